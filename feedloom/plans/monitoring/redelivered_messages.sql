WITH productive AS (
    SELECT m.*, records
    FROM raw_messages m
    JOIN (
        SELECT topic, partition_id, msg_offset, count(*) AS records FROM {{traced_feed}} GROUP BY ALL
    ) USING (topic, partition_id, msg_offset)
)
SELECT topic, partition_id, msg_offset,
       count(*) OVER same AS copies,
       received_at AS first_received_at,
       max(received_at) OVER same AS last_received_at,
       (count(*) OVER same - 1) * records AS surplus_records
FROM productive
WINDOW same AS (PARTITION BY value)
QUALIFY copies > 1
    AND row_number() OVER (PARTITION BY value ORDER BY received_at, topic, partition_id, msg_offset) = 1
