WITH partitions AS (
    SELECT topic, partition_id, max(msg_offset) + 1 AS last_end,
           max(msg_offset) FILTER (received_at < TIMESTAMP '2024-03-11') + 1 AS first_end
    FROM raw_messages
    GROUP BY ALL
), marks AS (
    SELECT topic, partition_id, last_end, first_end,
           if(bool_and(next_offset IS NOT NULL) OVER (), next_offset, 0) AS start
    FROM partitions
    LEFT JOIN (SELECT * FROM {{latest_commits}} WHERE group_id = 'feed_shadow')
        USING (topic, partition_id)
), runs AS (
    SELECT 1 AS run, topic, partition_id, start AS from_offset,
           greatest(start, first_end) AS next_offset
    FROM marks
    UNION ALL
    SELECT 2, topic, partition_id, greatest(start, first_end), greatest(start, last_end) FROM marks
), things AS (
    SELECT topic, partition_id, msg_offset, 'message' AS kind FROM raw_messages
    UNION ALL
    SELECT topic, partition_id, msg_offset, click_or_apply FROM {{traced_feed}}
)
SELECT r.*, count(*) FILTER (kind = 'message') AS messages,
       count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'apply') AS applies
FROM runs r
LEFT JOIN things t ON t.topic = r.topic AND t.partition_id = r.partition_id
                  AND msg_offset >= from_offset AND msg_offset < next_offset
GROUP BY ALL
