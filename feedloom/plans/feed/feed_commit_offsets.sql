SELECT group_id, topic, partition_id, saved.next_offset AS previous_offset,
       coalesce(reached.next_offset, saved.next_offset) AS next_offset
FROM {{latest_commits}} saved
FULL JOIN (
    SELECT 'feed_shadow' AS group_id, topic, partition_id, max(msg_offset) + 1 AS next_offset
    FROM raw_messages GROUP BY topic, partition_id
) reached USING (group_id, topic, partition_id)
