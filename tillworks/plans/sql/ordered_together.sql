WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS orders
    FROM (SELECT DISTINCT seq, id FROM $queue_lines WHERE supply IS NOT NULL)
)
SELECT a.id, (row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id))::INT AS rank,
       b.id AS other_id, count(*) AS together, together / a.orders AS confidence,
       confidence * (SELECT count(*) FROM $valid_orders) / b.orders AS lift
FROM members a JOIN members b ON a.seq = b.seq AND a.id != b.id
GROUP BY a.id, a.orders, b.id, b.orders
HAVING together >= 2
QUALIFY rank <= 5
