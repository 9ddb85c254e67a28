WITH calendar AS (
    SELECT id, inventory, unnest((SELECT list(DISTINCT day) FROM $screened_orders)) AS day FROM commodity
), sales AS (
    SELECT id, day, coalesce(inventory, 0) AS opening, coalesce(sum(number), 0)::BIGINT AS units_sold
    FROM calendar LEFT JOIN $sold_lines USING (id, day) GROUP BY ALL
)
SELECT id, day, units_sold,
       (opening - sum(units_sold) OVER (PARTITION BY id ORDER BY day))::BIGINT AS closing,
       (sum(units_sold) OVER (PARTITION BY id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
           AS units_7d,
       7 * closing::DOUBLE / nullif(units_7d, 0) AS cover_days
FROM sales
