SELECT initiator, coalesce(max(stored), 0)::DECIMAL(30, 2) AS opening, count(paid) AS accepted,
       (opening + coalesce(sum(paid), 0))::DECIMAL(30, 2) AS total
FROM $stored_totals
FULL JOIN (SELECT * FROM $settled_queue WHERE outcome = 'accepted') USING (initiator)
GROUP BY initiator
