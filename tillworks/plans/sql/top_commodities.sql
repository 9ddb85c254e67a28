WITH ranked AS MATERIALIZED (
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY sum(common_amount) DESC, id))::INT AS rank,
           id, sum(number)::BIGINT AS units, sum(common_amount) AS revenue_common
    FROM $sold_lines GROUP BY day, id HAVING revenue_common > 0
)
SELECT today.*, yesterday.rank::BIGINT AS previous_rank
FROM ranked today LEFT JOIN ranked yesterday ON yesterday.id = today.id AND yesterday.day = today.day - 1
WHERE today.rank <= 10
