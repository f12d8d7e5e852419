SELECT uuid, user_id, post_id, click_or_apply, "time"
FROM {{traced_feed}}
JOIN (SELECT * FROM raw_messages QUALIFY row_number() OVER (PARTITION BY value) = 1)
    USING (topic, partition_id, msg_offset)
