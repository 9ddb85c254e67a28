SELECT msg_partition, msg_offset, rid, payload,
       coalesce(fault, CASE WHEN rates IS NULL THEN 'no_rates' WHEN payer_rate = 0 THEN 'bad_initiator' END)
           AS reason,
       reason != 'bad_initiator' AS is_final
FROM $decoded_messages
WHERE reason IS NOT NULL
