WITH last_changes AS (
    SELECT * FROM {{ordered_changes}} QUALIFY change_no = max(change_no) OVER (PARTITION BY id)
)
SELECT id, user_id, post_id, status, create_at, modify_at, note
FROM last_changes
WHERE action != 'delete'
UNION ALL
SELECT * FROM applications WHERE id NOT IN (SELECT id FROM last_changes)
