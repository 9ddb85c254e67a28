SELECT time_bucket(INTERVAL 6 HOURS, arrival_ts) - to_hours(back) AS window_start, id, count(*) AS orders,
       sum(demand)::BIGINT AS units, max(demand)::BIGINT AS largest_demand
FROM (
    SELECT id, arrival_ts, sum(number) AS demand, unnest([0, 6, 12, 18]) AS back
    FROM $queue_lines GROUP BY seq, id, arrival_ts
)
GROUP BY ALL
