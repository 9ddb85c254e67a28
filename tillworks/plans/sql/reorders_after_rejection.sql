WITH verdicts AS MATERIALIZED (
    SELECT seq, user_id, outcome, epoch_us(arrival_ts) // 1000 AS arrival_ms,
           [item.id FOR item IN order_items] AS ids,
           min(seq) FILTER (outcome = 'accepted') OVER later AS next_seq,
           count(*) FILTER (outcome = 'rejected') OVER later AS later_rejections
    FROM $settled_queue
    WINDOW later AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT r.seq, r.user_id, r.next_seq,
       r.later_rejections - coalesce(a.later_rejections, 0) AS further_rejections,
       a.arrival_ms - r.arrival_ms AS wait_ms,
       CASE WHEN a.seq IS NOT NULL THEN len(list_intersect(r.ids, a.ids))::INT END AS shared_ids
FROM verdicts r LEFT JOIN verdicts a ON a.seq = r.next_seq
WHERE r.outcome = 'rejected'
