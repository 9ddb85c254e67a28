WITH stocked AS (
    SELECT seq, pos, l.id, number, rates, version, h.currency,
           CASE WHEN version IS NOT NULL THEN coalesce(h.price, 0) END::DECIMAL(12, 2) AS price
    FROM $queue_lines l
    LEFT JOIN $commodity_history h
        ON h.id = l.id
        AND coalesce(h.valid_from <= arrival_ts, true) AND coalesce(arrival_ts < h.valid_to, true)
)
SELECT seq, pos, id, version, price, currency, common_amount FROM $valued_lines
