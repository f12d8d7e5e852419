WITH starts AS (
    SELECT topic, partition_id, next_offset
    FROM (SELECT DISTINCT topic, partition_id FROM raw_messages)
    LEFT JOIN (SELECT * FROM {{latest_commits}} WHERE group_id = 'feed_main')
        USING (topic, partition_id)
)
SELECT topic, partition_id, msg_offset, uuid, user_id, post_id, click_or_apply, "time"
FROM {{traced_feed}} JOIN starts USING (topic, partition_id)
WHERE msg_offset >= next_offset OR EXISTS (SELECT 1 FROM starts WHERE next_offset IS NULL)
