SELECT msg_partition, msg_offset, service_ts, seq FROM $sequenced_messages
