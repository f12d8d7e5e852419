WITH states AS (
    SELECT id, 0 AS change_no, status, modify_at AS valid_from FROM applications
    UNION ALL
    SELECT id, change_no, CASE WHEN action = 'delete' THEN 'deleted' ELSE status END, changed_at
    FROM {{ordered_changes}}
), periods AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY id ORDER BY change_no)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT id, (row_number() OVER w)::INTEGER AS version, status, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(change_no) OVER w IS NULL AS is_current
FROM periods
WINDOW w AS (PARTITION BY id ORDER BY change_no)
