WITH flows AS MATERIALIZED (
    SELECT day, replace(initiator, 'CNY', 'RMB') AS payer_currency,
           replace(currency, 'CNY', 'RMB') AS price_currency, count(*) AS line_count,
           sum(number * price::DECIMAL(30, 2))::DECIMAL(30, 2) AS priced_amount,
           sum(common_amount) AS common_amount
    FROM $sold_lines WHERE currency IN ('RMB', 'CNY', 'USD', 'JPY', 'EUR') GROUP BY ALL
)
SELECT f.*, f.common_amount - coalesce(back.common_amount, 0) AS net_common
FROM flows f
LEFT JOIN flows back
    ON back.day = f.day AND back.payer_currency = f.price_currency AND back.price_currency = f.payer_currency
