SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY arrived_at, partition_no, msg_offset)::INT AS row_no,
       partition_no, msg_offset, arrived_at, payload,
       count(*) OVER (PARTITION BY topic) AS topic_size
FROM topic_messages
QUALIFY row_no <= 5
