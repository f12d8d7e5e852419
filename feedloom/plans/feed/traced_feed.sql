-- The feed records with the position and arrival of their messages, and what decided their label.
SELECT topic, partition_id, msg_offset, received_at,
       uuid, user_id, post_id, 'click' AS click_or_apply, "time", page, atype, NULL AS action
FROM {{app_events}}
UNION ALL
SELECT topic, partition_id, msg_offset, received_at,
       '-', user_id, post_id, 'apply', create_at, NULL, NULL, action
FROM {{change_records}}
WHERE is_apply
