-- Each message once, with its place in the order of service.
SELECT *, row_number() OVER (ORDER BY service_ts, msg_partition, msg_offset) AS seq
FROM (
    SELECT *, max(arrival_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS service_ts
    FROM (SELECT DISTINCT * FROM raw_orders)
)
