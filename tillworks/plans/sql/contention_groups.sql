WITH RECURSIVE scarce AS MATERIALIZED (
    SELECT DISTINCT seq, id
    FROM $queue_lines JOIN $check_availability USING (seq)
    WHERE fits AND number > 0
    QUALIFY sum(number) OVER (PARTITION BY id) > supply
), links AS MATERIALIZED (
    SELECT DISTINCT a.id AS one, b.id AS other FROM scarce a JOIN scarce b USING (seq)
), reached(origin, id) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT origin, other FROM reached JOIN links ON one = id WHERE other > origin
), members AS (
    SELECT id, min(origin) AS group_id FROM reached GROUP BY id
)
SELECT id, group_id, group_size, group_orders
FROM members
JOIN (
    SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT seq) AS group_orders
    FROM members JOIN scarce USING (id) GROUP BY group_id
) USING (group_id)
