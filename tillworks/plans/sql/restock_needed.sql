SELECT id, sum(number)::BIGINT AS demand, demand - supply AS needed,
       min(seq) FILTER (so_far > supply) AS first_short_seq,
       arg_min(arrival_ts, seq) FILTER (so_far > supply) AS needed_by
FROM (
    SELECT *, sum(number) OVER (PARTITION BY id ORDER BY seq) AS so_far
    FROM $queue_lines JOIN $quote_orders USING (seq) WHERE status = 'ok'
)
GROUP BY id, supply
HAVING sum(number) > supply
