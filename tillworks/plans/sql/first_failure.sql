SELECT seq, failure.pos, failure.id, reason, failure.number AS required, failure.stock_seen AS stock_left
FROM $settled_queue
WHERE outcome = 'rejected'
