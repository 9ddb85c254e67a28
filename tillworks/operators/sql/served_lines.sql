-- The lines in `claims` with the stock that each one sees. Orders are served one to a step, and a
-- list of the units taken so far is carried along. An order takes stock only if it `pays`.
WITH RECURSIVE slotted AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY id) AS slot FROM claims
), turns AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY seq) AS turn, seq, bool_and(pays) AS pays,
           list(slot ORDER BY slot) AS slots, list(need ORDER BY slot) AS needs,
           list(coalesce(supply - need, -1) ORDER BY slot) AS spare
    FROM (SELECT seq, slot, pays, supply, sum(number)::BIGINT AS need FROM slotted GROUP BY ALL)
    GROUP BY seq
), served(turn, seq, gone, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::MAP(BIGINT, BIGINT), [0::BIGINT FOR slot IN range(slots)]
    FROM (SELECT max(slot) AS slots FROM slotted)
    UNION ALL
    SELECT t.turn, t.seq, map(slots, list_select(taken, slots)),
           CASE WHEN pays AND list_bool_and([taken[slot] <= spare[i] FOR slot, i IN slots])
                THEN [units + coalesce(needs[list_position(slots, slot)], 0) FOR units, slot IN taken]
                ELSE taken END
    FROM served JOIN turns t ON t.turn = served.turn + 1
)
SELECT slotted.* EXCLUDE (slot),
       (supply - gone[slot] + number - sum(number) OVER (PARTITION BY seq, id ORDER BY pos))::BIGINT
           AS stock_seen,
       coalesce(number <= stock_seen, false) AS fits
FROM slotted JOIN (SELECT seq, gone FROM served) USING (seq)
