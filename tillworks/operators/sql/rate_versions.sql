-- Each rate document as a map from currency code to rate, or null if it is incomplete.
WITH texts AS (
    SELECT valid_from,
           CASE WHEN json_valid(doc)
                THEN json_extract_string(doc, ['RMB', 'RMB', 'USD', 'JPY', 'EUR']) END AS texts
    FROM rate_docs
), numbers AS (
    SELECT valid_from,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN TRY_CAST(text AS DECIMAL(12, 6)) END FOR text IN texts] AS rates
    FROM texts
)
SELECT valid_from,
       CASE WHEN list_count(rates) = 5 THEN map(['RMB', 'CNY', 'USD', 'JPY', 'EUR'], rates) END AS rates
FROM numbers
