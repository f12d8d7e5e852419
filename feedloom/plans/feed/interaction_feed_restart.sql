SELECT topic, partition_id, msg_offset, uuid, user_id, post_id, click_or_apply, "time",
       CASE WHEN received_at < TIMESTAMP '2024-03-11' THEN 1 ELSE 2 END AS run
FROM {{traced_feed}}
