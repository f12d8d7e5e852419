SELECT '-' AS uuid, user_id, post_id, 'apply' AS click_or_apply, create_at AS "time"
FROM {{change_records}}
WHERE is_apply
