WITH entries AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN id::BIGINT END AS number FROM past_results
), numbers AS (
    SELECT number, lag(number) OVER (ORDER BY number) AS previous, count(*) AS uses,
           count(DISTINCT (user_id, initiator, success, paid)) AS variants
    FROM entries WHERE number IS NOT NULL GROUP BY number
)
SELECT 'range' AS finding, coalesce(min(number), 0) AS first_id, coalesce(max(number), 0) AS last_id,
       count(number) AS row_count
FROM entries
UNION ALL SELECT 'not_numeric', 0, 0, count(*) FROM entries WHERE number IS NULL
UNION ALL SELECT 'gap', previous + 1, number - 1, 0 FROM numbers WHERE number > previous + 1
UNION ALL SELECT if(variants = 1, 'repeat', 'clash'), number, number, uses FROM numbers WHERE uses > 1
