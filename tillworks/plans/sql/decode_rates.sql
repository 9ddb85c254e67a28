SELECT valid_from, currency, rates[currency] AS rate, rates IS NOT NULL AS complete
FROM (SELECT *, unnest(['RMB', 'USD', 'JPY', 'EUR']) AS currency FROM $rate_versions)
