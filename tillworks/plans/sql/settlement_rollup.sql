SELECT coalesce(arrival_day::VARCHAR, 'all') AS day, coalesce(code, 'all') AS currency,
       count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'error') AS errors,
       count(DISTINCT user_id) FILTER (outcome = 'accepted') AS buyers,
       CASE WHEN code IS NOT NULL THEN coalesce(sum(paid), 0) END::DECIMAL(30, 2) AS paid,
       accepted / nullif(accepted + rejected, 0) AS acceptance_rate
FROM (
    SELECT day AS arrival_day, outcome, user_id, paid,
           if(initiator IN ('RMB', 'CNY', 'USD', 'JPY', 'EUR'), initiator, 'other') AS code
    FROM $settled_queue
)
GROUP BY CUBE (arrival_day, code)
