SELECT id, alert, seq, arrival_ts, requested::BIGINT AS requested
FROM (
    SELECT *, sum(number) OVER (PARTITION BY id ORDER BY seq) AS requested,
           unnest(['low', 'oversold']) AS alert
    FROM $queue_lines WHERE number > 0
)
WHERE if(alert = 'low', requested >= 0.8 * supply, requested > supply)
QUALIFY row_number() OVER (PARTITION BY id, alert ORDER BY seq) = 1
