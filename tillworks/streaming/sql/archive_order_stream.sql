SELECT timezone('UTC', arrival_ts)::DATE AS day, coalesce(fault, 'ok') AS status, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(*) - count(rid) AS null_rids
FROM $decoded_messages
GROUP BY ALL
