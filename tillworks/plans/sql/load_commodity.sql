SELECT id, coalesce(c.price, 0)::DECIMAL(12, 2) AS price, currency, coalesce(c.inventory, 0) AS inventory,
       CASE WHEN currency IN ('RMB', 'CNY') THEN 'RMB'
            WHEN currency IN ('USD', 'JPY', 'EUR') THEN currency END AS rate_code,
       concat_ws(',', CASE WHEN c.price IS NULL THEN 'null_price' END,
                      CASE WHEN c.price <= 0 THEN 'price_not_positive' END,
                      CASE WHEN rate_code IS NULL THEN 'unknown_currency' END,
                      CASE WHEN c.inventory IS NULL THEN 'null_inventory' END,
                      CASE WHEN c.inventory < 0 THEN 'negative_inventory' END) AS issues
FROM commodity c
