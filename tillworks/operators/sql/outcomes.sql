-- The orders in `queue`, settled from their `stocked` lines, which come back nested in `lines`.
WITH valued AS MATERIALIZED $valued_lines,
dues AS MATERIALIZED $order_totals,
claims AS (
    SELECT valued.*, coalesce(abs(due) < 1000000000000000000, false) AS pays
    FROM valued JOIN dues USING (seq)
    WHERE valued.rates IS NOT NULL
),
checked AS (
    SELECT seq, list(line ORDER BY id, pos) AS lines,
           first(line ORDER BY id, pos) FILTER (NOT fits) AS failure
    FROM (
        SELECT *, struct_pack(pos, id, number, price, currency, rate, common_amount, supply,
                              stock_seen, fits) AS line
        FROM $served_lines
    )
    GROUP BY seq
), explained AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN rates IS NULL THEN 'no_rates'
                WHEN failure.supply IS NOT NULL THEN 'insufficient_stock'
                WHEN failure IS NOT NULL THEN 'unknown_item'
                WHEN payer_rate = 0 THEN 'bad_initiator'
                WHEN abs(due) >= 1000000000000000000 THEN 'bad_amount' END AS reason
    FROM dues LEFT JOIN checked USING (seq)
)
SELECT *,
       CASE WHEN reason IS NULL THEN 'accepted' WHEN failure IS NULL THEN 'error' ELSE 'rejected' END
           AS outcome,
       CASE outcome WHEN 'accepted' THEN due WHEN 'rejected' THEN 0 END::DECIMAL(20, 2) AS paid
FROM explained
