SELECT failure.id AS id, failure.supply IS NOT NULL AS listed, count(DISTINCT seq) AS orders,
       count(DISTINCT user_id) AS users, coalesce(sum(line.common_amount), 0) AS lost_common,
       coalesce(sum(line.common_amount) FILTER (line.id = failure.id), 0) AS own_common
FROM (SELECT *, unnest(lines) AS line FROM $settled_queue WHERE outcome = 'rejected')
GROUP BY ALL
