SELECT topic, partition_id, msg_offset + 1 AS first_missing, higher - 1 AS last_missing,
       higher - msg_offset - 1 AS missing, received_at AS before_at, after_at
FROM (
    SELECT *, lead(msg_offset) OVER w AS higher, lead(received_at) OVER w AS after_at
    FROM raw_messages
    WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
WHERE higher > msg_offset + 1
