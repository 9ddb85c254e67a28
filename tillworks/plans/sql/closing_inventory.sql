SELECT id, coalesce(inventory, 0) AS opening, coalesce(sum(number), 0)::BIGINT AS units_sold,
       opening - units_sold AS closing, count(DISTINCT seq) AS accepted_orders,
       CASE WHEN closing = 0 THEN max(seq) END AS sold_out_seq,
       CASE WHEN closing = 0 THEN arg_max(arrival_ts, seq) END AS sold_out_ts
FROM commodity LEFT JOIN (SELECT * FROM $sold_lines WHERE number > 0) USING (id)
GROUP BY id, inventory
