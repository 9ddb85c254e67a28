WITH queue AS (
    SELECT seq, fault, initiator, order_items, v.rates,
           CASE WHEN v.rates IS NOT NULL THEN coalesce(v.rates[initiator], 0) END AS payer_rate
    FROM $valid_orders
    ASOF LEFT JOIN $rate_versions v ON order_time::HUGEINT * 1000 >= epoch_us(v.valid_from)
)
SELECT seq, initiator, sent.quote AS sent_quote, arrived.quote AS arrival_quote,
       (arrived.quote - sent.quote)::DECIMAL(30, 2) AS slippage
FROM $quotes sent JOIN $quote_orders arrived USING (seq)
WHERE sent.quote != arrived.quote
