WITH waiting AS (
    SELECT seq FROM $settle_orders WHERE reason = 'insufficient_stock'
), shelves AS (
    SELECT id, inventory - units_sold AS supply
    FROM $merge_commodity_changes JOIN $closing_inventory USING (id)
), claims AS (
    SELECT seq, pos, id, number, common_amount, shelves.supply, true AS pays
    FROM $queue_lines JOIN waiting USING (seq) LEFT JOIN shelves USING (id)
    WHERE payer_rate != 0
)
SELECT seq, bool_and(fits) AS released, min(id) FILTER (NOT fits) AS waits_for,
       sum(common_amount) AS common_total
FROM $served_lines
GROUP BY seq
