SELECT topic, partition_id, msg_offset, action, user_id, post_id, create_at AS "time"
FROM {{change_records}}
WHERE is_apply AND lower(action) IS DISTINCT FROM 'insert'
