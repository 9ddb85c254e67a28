WITH queue AS MATERIALIZED $decoded_messages,
changed AS (
    SELECT commodity_id, changed_ts, (sum(coalesce(added, 0)) OVER so_far)::BIGINT AS restocked,
           last_value(price IGNORE NULLS) OVER so_far AS new_price,
           last_value(currency IGNORE NULLS) OVER so_far AS new_currency
    FROM (SELECT DISTINCT * FROM commodity_changes)
    WINDOW so_far AS (PARTITION BY commodity_id ORDER BY changed_ts, change_id)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY commodity_id, changed_ts)
), stocked AS (
    SELECT seq, pos, id, number, rates, payer_rate, coalesce(new_price, l.price, 0) AS price,
           coalesce(new_currency, l.currency) AS currency,
           coalesce(l.supply + restocked, l.supply, restocked) AS supply
    FROM $stocked_lines l ASOF LEFT JOIN changed ON id = commodity_id AND service_ts >= changed_ts
)
SELECT seq, rid, outcome, reason, paid FROM $outcomes
