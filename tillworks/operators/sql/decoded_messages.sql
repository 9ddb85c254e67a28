-- Each message as a typed order with its fault, and the rates in force when it arrived.
WITH sent AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           json_extract(body, '$.items[*]') AS items,
           [[body ->> 'time'], [item ->> 'id' FOR item IN items], [item ->> 'number' FOR item IN items]]
               AS texts
    FROM $sequenced_messages
), typed AS (
    SELECT *,
           [[CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN TRY_CAST(text AS BIGINT) END
             FOR text IN field] FOR field IN texts] AS integers,
           integers[1][1] AS order_time, integers[2] AS ids, integers[3] AS numbers,
           body ->> 'user_id' AS user_id, body ->> 'initiator' AS initiator
    FROM sent
)
SELECT typed.* EXCLUDE (body, items, texts, integers, ids, numbers), rates,
       [{'id': id, 'number': TRY_CAST(numbers[i] AS INT)} FOR id, i IN ids] AS order_items,
       CASE WHEN rates IS NOT NULL THEN coalesce(rates[initiator], 0) END AS payer_rate,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN user_id IS NULL OR initiator IS NULL OR order_time IS NULL
                 OR json_type(body, 'items') IS DISTINCT FROM 'ARRAY'
                 OR list_count(texts[2]) + list_count(texts[3]) < 2 * len(items) THEN 'missing_field'
            WHEN list_count(ids) < len(items) THEN 'bad_item_id'
            WHEN len([n FOR n IN numbers IF n BETWEEN 0 AND 2147483647]) < len(items)
            THEN 'bad_quantity' END AS fault
FROM typed
ASOF LEFT JOIN $rate_versions ON arrival_ts >= valid_from
