-- The orders in `queue` with the total of their `valued` lines, and that total in their currency.
-- The amount is rounded half-up by whole-number division, so it never passes through a float.
WITH totals AS (
    SELECT seq, sum(common_amount) AS total, bool_or(price IS NULL) AS unlisted FROM valued GROUP BY seq
), scaled AS (
    SELECT queue.*, unlisted, coalesce(total, 0) AS common_total,
           (common_total * 100000000)::HUGEINT AS dividend, (payer_rate * 1000000)::HUGEINT AS divisor
    FROM queue LEFT JOIN totals USING (seq)
)
SELECT * EXCLUDE (dividend, divisor),
       (sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // nullif(2 * abs(divisor), 0))
       )::DECIMAL(30, 0) * 0.01 AS due
FROM scaled
