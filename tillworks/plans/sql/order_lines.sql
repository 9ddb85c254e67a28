WITH queue AS $decoded_messages
SELECT msg_partition, msg_offset, pos, id, number,
       (row_number() OVER (PARTITION BY seq ORDER BY id, pos) - 1)::INT AS check_pos,
       (sum(number) OVER (PARTITION BY seq, id))::BIGINT AS demand
FROM $stocked_lines
