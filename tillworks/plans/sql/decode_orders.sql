SELECT msg_partition, msg_offset, fault AS reason,
       CASE WHEN fault IS NULL THEN user_id END AS user_id,
       CASE WHEN fault IS NULL THEN initiator END AS initiator,
       CASE WHEN fault IS NULL THEN order_time END AS order_time,
       CASE WHEN fault IS NULL THEN len(order_items)::INT END AS line_count,
       CASE WHEN fault IS NULL
            THEN coalesce(list_sum([item.number FOR item IN order_items]), 0)::BIGINT END AS units
FROM $decoded_messages
