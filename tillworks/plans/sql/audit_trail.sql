SELECT seq, rid, outcome, reason, failure.id AS failed_id, failure.number AS required,
       failure.stock_seen AS stock_left,
       outcome = 'accepted' AND coalesce(list_bool_or([line.rate = 0 FOR line IN lines]), false) AS zero_rate,
       CASE WHEN fault IS NULL THEN printf(
           '{ user_id: %s, initiator: %s, time: %d, items: [%s] }', user_id, initiator, order_time,
           coalesce(array_to_string([
               printf('{ id: %d, number: %d }', line[1], line[3])
               FOR line IN list_sort([[item.id, pos, item.number] FOR item, pos IN order_items])
           ], ', '), '')
       ) END AS order_text
FROM $settled_messages
