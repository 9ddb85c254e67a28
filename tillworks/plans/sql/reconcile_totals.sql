WITH ledger AS (
    SELECT initiator, count(*) AS payments, sum(paid) AS amount
    FROM (SELECT DISTINCT * FROM past_results WHERE success = 1) GROUP BY initiator
)
SELECT initiator, coalesce(payments, 0) AS accepted, coalesce(amount, 0)::DECIMAL(30, 2) AS booked, stored,
       (stored - booked)::DECIMAL(32, 2) AS difference,
       CASE WHEN kept.initiator IS NULL THEN 'no_total'
            WHEN stored IS NULL THEN 'unreadable'
            WHEN difference = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM ledger FULL JOIN $stored_totals kept USING (initiator)
