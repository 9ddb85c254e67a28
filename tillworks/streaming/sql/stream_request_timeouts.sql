SELECT s.rid, count(arrival_ts) AS matches, min(arrival_ts) AS first_arrival_ts,
       epoch_us(first_arrival_ts) // 1000 - epoch_us(opened_ts) // 1000 AS delay_ms, matches = 0 AS timed_out
FROM reply_slots s
LEFT JOIN (SELECT DISTINCT * FROM raw_orders) m
    ON m.rid = s.rid AND abs(epoch_us(arrival_ts) - epoch_us(opened_ts)) <= 50000000
WHERE reply IS NULL
GROUP BY s.rid, opened_ts
