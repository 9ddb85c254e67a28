WITH queue AS $valid_orders
SELECT seq, status, CASE WHEN status != 'no_rates' THEN common_total END AS common_total, quote
FROM $quotes
