SELECT id, revenue_common, row_number() OVER best_first AS rank,
       sum(revenue_common) OVER best_first AS cumulative_common,
       CASE WHEN (cumulative_common - revenue_common) * 100 < 80 * sum(revenue_common) OVER () THEN 'A'
            WHEN (cumulative_common - revenue_common) * 100 < 95 * sum(revenue_common) OVER () THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (
    SELECT id, coalesce(sum(common_amount), 0) AS revenue_common
    FROM commodity LEFT JOIN $sold_lines USING (id) GROUP BY id
)
WINDOW best_first AS (ORDER BY revenue_common DESC, id)
