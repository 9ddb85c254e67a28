-- The lines in `stocked` with their rate and their value in common units.
SELECT *,
       CASE WHEN rates IS NOT NULL AND price IS NOT NULL
            THEN coalesce(rates[currency], 0) END::DECIMAL(12, 6) AS rate,
       (price::DECIMAL(30, 2) * number * rate)::DECIMAL(38, 8) AS common_amount
FROM stocked
