WITH claims AS (SELECT *, true AS pays FROM $queue_lines)
SELECT seq, coalesce(bool_and(fits), true) AS accepted
FROM $valid_orders LEFT JOIN $served_lines USING (seq)
GROUP BY seq
