SELECT id, user_id, initiator, success, paid FROM past_results
UNION ALL
SELECT id::VARCHAR, user_id, initiator, success, paid FROM $settle_order_stream
