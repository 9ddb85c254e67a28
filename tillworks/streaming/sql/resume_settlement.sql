SELECT id, price, currency, (coalesce(inventory, 0) - coalesce(sum(number), 0))::BIGINT AS inventory,
       coalesce(sum(number), 0)::BIGINT AS units_sold, max(result_id) AS last_result_id
FROM commodity c
LEFT JOIN (
    SELECT result_id, unnest(order_items, recursive := true) FROM $settled_messages WHERE outcome = 'accepted'
) USING (id)
GROUP BY id, price, currency, c.inventory
