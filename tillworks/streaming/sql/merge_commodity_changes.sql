SELECT id, coalesce(new_price, price) AS price, coalesce(new_currency, currency) AS currency,
       (coalesce(inventory, 0) + coalesce(added, 0))::BIGINT AS inventory,
       coalesce(changes, 0) AS changes, last_changed_ts
FROM commodity
FULL JOIN (
    SELECT commodity_id AS id, arg_max(price, (changed_ts, change_id)) AS new_price,
           arg_max(currency, (changed_ts, change_id)) AS new_currency, sum(added) AS added,
           count(*) AS changes, max(changed_ts) AS last_changed_ts
    FROM (SELECT DISTINCT * FROM commodity_changes) GROUP BY id
) USING (id)
