-- The lines of the faultless orders in `queue`, each with its entry in the opening catalog.
SELECT l.* EXCLUDE (item, order_items), item.id, item.number, currency,
       CASE WHEN c.id IS NOT NULL THEN coalesce(price, 0) END::DECIMAL(12, 2) AS price,
       CASE WHEN c.id IS NOT NULL THEN coalesce(inventory, 0) END AS supply
FROM (
    SELECT *, unnest(order_items) AS item, (generate_subscripts(order_items, 1) - 1)::INT AS pos
    FROM queue WHERE fault IS NULL
) l
LEFT JOIN commodity c ON c.id = item.id
