SELECT id, count(DISTINCT seq) AS orders, count(DISTINCT user_id) AS users, sum(number)::BIGINT AS units,
       count(DISTINCT seq) FILTER (missing = 1) AS sole_orders, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY seq) AS missing
    FROM $queue_lines WHERE supply IS NULL
)
GROUP BY id
