WITH receipts AS (
    SELECT initiator, valid_from AS taken_under, sum(paid) AS paid,
           sum(paid::DECIMAL(30, 2) * payer_rate) AS booked
    FROM $settled_queue WHERE outcome = 'accepted' GROUP BY ALL
)
SELECT valid_from, r.initiator, rate, coalesce(sum(paid), 0)::DECIMAL(30, 2) AS held,
       coalesce(sum(booked), 0) AS booked_common, held * rate - booked_common AS gain_common
FROM (
    SELECT valid_from, unnest(map_keys(rates)) AS initiator, unnest(map_values(rates)) AS rate
    FROM $rate_versions
) r
LEFT JOIN receipts ON receipts.initiator = r.initiator AND taken_under < valid_from
GROUP BY valid_from, r.initiator, rate
