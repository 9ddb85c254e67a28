SELECT seq, pos, id, number, stock_seen, fits, CASE outcome WHEN 'accepted' THEN number ELSE 0 END AS taken
FROM (SELECT seq, outcome, unnest(lines, recursive := true) FROM $settled_queue)
