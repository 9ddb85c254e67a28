SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) AS minute_start, count(*) AS messages,
       count(DISTINCT msg_partition)::INT AS partitions, count(fault) AS unusable,
       coalesce(sum(len(order_items)) FILTER (fault IS NULL), 0)::BIGINT AS line_count,
       max(in_batch) AS peak_3s
FROM (
    SELECT *, count(*) OVER (PARTITION BY time_bucket(INTERVAL 3 SECONDS, arrival_ts)) AS in_batch
    FROM $decoded_messages
)
GROUP BY minute_start
