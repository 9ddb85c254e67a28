SELECT rid, 'never_sent' AS problem, 0::BIGINT AS messages, opened_ts AS since_ts
FROM reply_slots ANTI JOIN raw_orders USING (rid)
WHERE reply IS NULL
UNION ALL
SELECT rid, 'no_slot', count(*), min(arrival_ts)
FROM (SELECT DISTINCT * FROM raw_orders WHERE rid IS NOT NULL) ANTI JOIN reply_slots USING (rid)
GROUP BY rid
