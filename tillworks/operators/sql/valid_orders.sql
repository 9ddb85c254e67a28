-- Queued orders whose lines can be processed.
SELECT * FROM $screened_orders WHERE fault IS NULL
