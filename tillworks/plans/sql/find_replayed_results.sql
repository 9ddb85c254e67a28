WITH charges AS (
    SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id, user_id, initiator, paid
    FROM past_results WHERE success = 1 AND paid > 0 AND regexp_full_match(id, '[0-9]{1,18}')
)
SELECT later.id, user_id, initiator, paid, max(earlier.id) AS earlier_id
FROM charges later JOIN charges earlier USING (user_id, initiator, paid)
WHERE later.id - earlier.id BETWEEN 1 AND 50
GROUP BY ALL
