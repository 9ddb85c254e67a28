SELECT seq, count(id)::INT AS commodities, (count(id) - count(supply))::INT AS unknown_ids,
       (count(*) FILTER (demand > supply))::INT AS short_ids,
       coalesce(sum(demand - supply) FILTER (demand > supply), 0)::BIGINT AS missing_units,
       unknown_ids + short_ids = 0 AS fits
FROM $valid_orders
LEFT JOIN (SELECT seq, id, supply, sum(number) AS demand FROM $queue_lines GROUP BY ALL) USING (seq)
GROUP BY seq
