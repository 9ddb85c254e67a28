SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       count(*) AS messages, max(delivered) - count(*) AS redelivered,
       count(*) FILTER (msg_offset > previous + 1) AS gaps,
       count(*) FILTER (arrival_ts < service_ts) AS late,
       max(epoch_us(service_ts) - epoch_us(arrival_ts)) // 1000 AS max_late_ms
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous
    FROM $sequenced_messages
)
JOIN (SELECT msg_partition, count(*) AS delivered FROM raw_orders GROUP BY ALL) USING (msg_partition)
GROUP BY msg_partition
