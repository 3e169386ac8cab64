WITH spaced AS (
    SELECT topic, partition_no, msg_offset, count(*) OVER (PARTITION BY topic) AS topic_size,
           msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS skipped
    FROM topic_messages
)
SELECT topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) / max(topic_size) AS topic_share
FROM spaced
GROUP BY ALL
