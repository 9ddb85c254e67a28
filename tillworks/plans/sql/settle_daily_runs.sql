WITH days AS (
    SELECT timezone('UTC', service_ts)::DATE AS day, count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'error') AS errors,
           coalesce(sum(list_sum([line.number FOR line IN lines])) FILTER (outcome = 'accepted'), 0)::BIGINT
               AS units_sold,
           max(result_id) AS last_result_id
    FROM $settled_messages GROUP BY day
)
SELECT day, accepted, rejected, errors, units_sold,
       ((SELECT coalesce(sum(inventory), 0) FROM commodity) - sum(units_sold) OVER (ORDER BY day))::BIGINT
           AS closing_units,
       last_result_id
FROM days
