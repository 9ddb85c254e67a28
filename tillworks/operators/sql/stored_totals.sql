-- The totals that are kept as text, as numbers.
SELECT initiator,
       CASE WHEN regexp_full_match(total, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(total AS DECIMAL(30, 2)) END AS stored
FROM opening_totals
