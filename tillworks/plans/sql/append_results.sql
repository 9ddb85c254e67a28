SELECT id, user_id, initiator, success, paid, NULL::BIGINT AS seq FROM past_results
UNION ALL
SELECT ($last_result_id + row_number() OVER (ORDER BY seq))::VARCHAR, user_id, initiator,
       (outcome = 'accepted')::INT, paid, seq
FROM $settled_queue
WHERE outcome != 'error'
