-- The queue with each order's fault and the rates in force when it arrived.
SELECT o.*, rates, valid_from,
       timezone('UTC', arrival_ts)::DATE AS day,
       CASE WHEN rates IS NOT NULL THEN coalesce(rates[initiator], 0) END::DECIMAL(12, 6) AS payer_rate,
       CASE WHEN list_bool_or([item.id IS NULL FOR item IN order_items]) THEN 'bad_item_id'
            WHEN list_bool_or([coalesce(item.number, -1) < 0 FOR item IN order_items])
            THEN 'bad_quantity' END AS fault
FROM queued_orders o
ASOF LEFT JOIN $rate_versions ON arrival_ts >= valid_from
