WITH entries AS (
    SELECT user_id, initiator, success = 1 AS ok, paid, true AS past
    FROM (SELECT DISTINCT * FROM past_results)
    UNION ALL
    SELECT user_id, initiator, outcome = 'accepted', paid, false FROM $settled_queue WHERE outcome != 'error'
)
SELECT user_id, initiator,
       count(*) FILTER (ok AND past) AS past_accepted,
       coalesce(sum(paid) FILTER (ok AND past), 0)::DECIMAL(30, 2) AS past_paid,
       count(*) FILTER (ok AND NOT past) AS new_accepted,
       coalesce(sum(paid) FILTER (ok AND NOT past), 0)::DECIMAL(30, 2) AS new_paid,
       count(*) FILTER (NOT ok) AS rejected, (past_paid + new_paid)::DECIMAL(30, 2) AS total_paid
FROM entries
GROUP BY user_id, initiator
