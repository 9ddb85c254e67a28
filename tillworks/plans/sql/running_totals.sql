SELECT seq, initiator, paid,
       (coalesce(stored, 0) + sum(paid) OVER (PARTITION BY initiator ORDER BY seq))::DECIMAL(30, 2) AS total
FROM $settled_queue LEFT JOIN $stored_totals USING (initiator)
WHERE outcome = 'accepted'
