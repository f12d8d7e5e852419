WITH positions AS (
    SELECT *
    FROM (
        SELECT unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id, *
        FROM (SELECT DISTINCT topic, partition_id FROM raw_messages)
    )
    LEFT JOIN {{latest_commits}} USING (group_id, topic, partition_id)
)
SELECT group_id, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
       min(received_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending_at,
       CASE WHEN next_offset IS NULL THEN 'no_offset'
            WHEN next_offset < min(msg_offset) THEN 'expired'
            WHEN pending > 0 THEN 'behind'
            ELSE 'caught_up' END AS state
FROM positions JOIN raw_messages USING (topic, partition_id)
GROUP BY group_id, topic, partition_id, next_offset
