SELECT result_id AS id, seq, rid, user_id, initiator, (outcome = 'accepted')::INT AS success, paid
FROM $settled_messages
WHERE outcome != 'error'
