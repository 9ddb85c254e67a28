WITH pauses AS (
    SELECT *, epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER in_time) AS pause
    FROM queued_orders WINDOW in_time AS (PARTITION BY user_id ORDER BY arrival_ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER in_time AS session
    FROM pauses WINDOW in_time AS (PARTITION BY user_id ORDER BY arrival_ts, seq)
)
SELECT user_id, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS orders,
       sum(len(order_items))::BIGINT AS line_count, min(seq) AS first_seq
FROM numbered
GROUP BY user_id, session
