SELECT initiator, id, user_id, paid, so_far::DECIMAL(30, 2) AS cumulative_paid, count(*)::INT AS hits
FROM (
    SELECT *, sum(paid) OVER (PARTITION BY initiator) AS total,
           sum(paid) OVER (PARTITION BY initiator ORDER BY id, user_id, paid) AS so_far
    FROM (SELECT DISTINCT * FROM past_results WHERE success = 1 AND paid > 0)
)
JOIN range(1, 400, 2) points(point) ON (so_far - paid) * 400 < total * point AND total * point <= so_far * 400
GROUP BY ALL
