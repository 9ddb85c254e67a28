SELECT msg_partition, msg_offset, seq, rid, outcome, reason, paid,
       CASE outcome WHEN 'error' THEN '-1' ELSE result_id::VARCHAR END AS reply
FROM $settled_messages
