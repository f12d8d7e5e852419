SELECT *, (
    SELECT count(*) FROM raw_messages m
    WHERE m.topic = r.topic AND m.partition_id = r.partition_id
      AND msg_offset >= to_offset AND msg_offset < from_offset
) AS replayed
FROM (
    SELECT group_id, topic, partition_id, committed_at,
           lag(next_offset) OVER (
               PARTITION BY group_id, topic, partition_id ORDER BY committed_at, next_offset
           ) AS from_offset,
           next_offset AS to_offset
    FROM (SELECT DISTINCT * FROM offset_commits)
    QUALIFY to_offset < from_offset
) r
