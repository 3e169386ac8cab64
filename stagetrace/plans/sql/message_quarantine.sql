SELECT topic, partition_no, msg_offset, arrived_at, payload, problem
FROM checked_messages
WHERE problem IS NOT NULL
