WITH changes AS (
    SELECT * FROM {{ordered_changes}}
)
SELECT c.topic, c.partition_id, c.msg_offset,
       if(o.action = 'delete' AND c.action != 'delete', 'revives', 'stale') AS finding,
       c.id, c.action, c.changed_at AS change_time, o.changed_at AS newer_time
FROM changes c
JOIN changes o ON o.id = c.id AND o.change_no > c.change_no AND o.received_at < c.received_at
QUALIFY o.change_no = max(o.change_no) OVER (PARTITION BY c.id, c.change_no)
UNION ALL
SELECT topic, partition_id, msg_offset, 'no_insert', id, action, changed_at, NULL
FROM changes
WHERE change_no = 1 AND id NOT IN (SELECT id FROM applications)
  AND id NOT IN (SELECT id FROM changes WHERE action = 'insert')
