-- The orders in `queue` with their status and quote, whatever the stock.
WITH stocked AS $stocked_lines, valued AS $valued_lines
SELECT *,
       CASE WHEN payer_rate IS NULL THEN 'no_rates'
            WHEN unlisted THEN 'unknown_item'
            WHEN payer_rate = 0 THEN 'bad_initiator'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN due END::DECIMAL(30, 2) AS quote
FROM $order_totals
