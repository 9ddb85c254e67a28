WITH queue AS MATERIALIZED $screened_orders,
corrections AS (
    SELECT commodity_id AS id, sum(added)::BIGINT AS added
    FROM (SELECT DISTINCT * FROM commodity_changes) GROUP BY id
), stocked AS (
    SELECT * REPLACE (supply + coalesce(added, 0) AS supply)
    FROM $stocked_lines LEFT JOIN corrections USING (id)
)
SELECT seq, user_id, initiator, was.outcome AS old_outcome, now.outcome AS new_outcome,
       (coalesce(now.paid, 0) - coalesce(was.paid, 0))::DECIMAL(20, 2) AS paid_change
FROM $settle_orders was JOIN $outcomes now USING (seq)
WHERE was.outcome != now.outcome
