SELECT rid, msg_partition, msg_offset, arrival_ts AS first_ts, max(arrival_ts) OVER request AS last_ts,
       count(*) OVER request - 1 AS retries, count(DISTINCT [payload]) OVER request > 1 AS changed
FROM (SELECT DISTINCT * FROM raw_orders WHERE rid != '')
WINDOW request AS (PARTITION BY rid)
QUALIFY row_number() OVER (request ORDER BY arrival_ts, msg_partition, msg_offset) = 1
