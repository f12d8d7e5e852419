-- Each group's latest saved position in each partition.
SELECT group_id, topic, partition_id, next_offset
FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, next_offset DESC
) = 1
