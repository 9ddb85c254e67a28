WITH edits AS (
    SELECT commodity_id AS id, changed_ts AS valid_from, change_id, price, currency FROM commodity_changes
    UNION
    SELECT id, NULL, NULL, price, currency FROM commodity
), states AS (
    SELECT id, valid_from,
           {'price': last_value(price IGNORE NULLS) OVER so_far,
            'currency': last_value(currency IGNORE NULLS) OVER so_far} AS state
    FROM edits
    WINDOW so_far AS (PARTITION BY id ORDER BY valid_from NULLS FIRST, change_id)
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, (row_number() OVER in_time)::INT AS version, valid_from,
       lead(valid_from) OVER in_time AS valid_to, state.price, state.currency
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
