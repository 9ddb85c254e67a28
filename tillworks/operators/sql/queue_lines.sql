-- The valued lines of the valid queued orders.
WITH queue AS $screened_orders, stocked AS $stocked_lines
SELECT * FROM $valued_lines
