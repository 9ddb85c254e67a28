SELECT seq, rid, user_id, first(seq) OVER request AS first_seq, initiator, paid,
       coalesce(list_sum([item.number FOR item IN order_items]), 0)::BIGINT AS units,
       initiator = first(initiator) OVER request
           AND list_sort(order_items) = first(list_sort(order_items)) OVER request AS same_order
FROM $settled_queue
WHERE outcome = 'accepted' AND rid != ''
WINDOW request AS (PARTITION BY rid, user_id ORDER BY seq)
QUALIFY seq > first_seq
