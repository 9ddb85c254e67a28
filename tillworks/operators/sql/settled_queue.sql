-- The queued orders, settled against the opening catalog.
WITH queue AS MATERIALIZED $screened_orders, stocked AS $stocked_lines
SELECT * FROM $outcomes
