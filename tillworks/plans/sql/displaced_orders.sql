WITH settled AS MATERIALIZED $settled_queue,
losers AS (
    SELECT seq, arrival_ts, failure.id,
           list_sum([line.number FOR line IN lines IF line.id = failure.id])::BIGINT AS demand
    FROM settled WHERE reason = 'insufficient_stock'
), sales AS (
    SELECT seq, user_id, arrival_ts, unnest(lines, recursive := true) FROM settled WHERE outcome = 'accepted'
)
SELECT l.seq, l.id, demand, s.seq AS winner_seq, s.user_id AS winner_user_id,
       epoch_us(l.arrival_ts) // 1000 - epoch_us(s.arrival_ts) // 1000 AS missed_by_ms
FROM losers l
LEFT JOIN sales s ON s.id = l.id AND stock_seen >= demand AND stock_seen - number < demand
