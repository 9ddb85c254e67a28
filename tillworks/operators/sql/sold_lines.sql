-- The lines of the accepted queued orders.
SELECT seq, day, arrival_ts, initiator, unnest(lines, recursive := true)
FROM $settled_queue
WHERE outcome = 'accepted'
