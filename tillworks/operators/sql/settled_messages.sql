-- The messages, settled against the opening catalog, with the last result id given out so far.
WITH queue AS MATERIALIZED $decoded_messages, stocked AS $stocked_lines
SELECT *, $last_result_id + count(paid) OVER (ORDER BY seq) AS result_id
FROM $outcomes
