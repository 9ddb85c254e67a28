WITH queue AS (SELECT * FROM $decoded_messages WHERE fault IS NULL)
SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts) AS hour_start, initiator, count(*) AS orders,
       sum(quote)::DECIMAL(32, 2) AS quoted, max(quote) AS largest_quote
FROM $quotes
WHERE status = 'ok'
GROUP BY ALL
