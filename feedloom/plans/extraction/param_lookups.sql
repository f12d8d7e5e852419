-- Every app log with two maps: `top` holds each parameter as text, and `grouped` each field under
-- 'group&field'. A scalar under a group's name has all top-level parameters as its fields.
WITH entries AS (
    SELECT * FROM {{nested_params}}
), params AS (
    SELECT topic, partition_id, msg_offset, param, bool_or(field IS NULL) AS is_scalar,
           coalesce(
               any_value(value) FILTER (field IS NULL),
               '{' || string_agg(to_json(field) || ':' || to_json(value), ',' ORDER BY field) || '}'
           ) AS text
    FROM entries
    GROUP BY ALL
), fields AS (
    SELECT topic, partition_id, msg_offset, param || '&' || field AS name, value
    FROM entries
    WHERE field IS NOT NULL
    UNION ALL
    SELECT topic, partition_id, msg_offset, g.param || '&' || p.param, p.text
    FROM params g JOIN params p USING (topic, partition_id, msg_offset)
    WHERE g.is_scalar AND g.param IN ('dmch', 'dmalog')
)
SELECT topic, partition_id, msg_offset, received_at, top, grouped
FROM {{app_logs}}
LEFT JOIN (
    SELECT topic, partition_id, msg_offset, map_from_entries(list((param, text))) AS top
    FROM params GROUP BY ALL
) USING (topic, partition_id, msg_offset)
LEFT JOIN (
    SELECT topic, partition_id, msg_offset, map_from_entries(list((name, value))) AS grouped
    FROM fields GROUP BY ALL
) USING (topic, partition_id, msg_offset)
