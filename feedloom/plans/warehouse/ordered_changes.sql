-- The usable change records, typed, and numbered in the order in which they apply to their id.
WITH records AS (
    SELECT * REPLACE (
               try_cast(id AS BIGINT) AS id,
               lower(action) AS action,
               CASE WHEN regexp_full_match(modify_at, '\d{1,18}') THEN modify_at::BIGINT END AS modify_at
           ),
           '-' AS uuid, create_at AS "time"
    FROM {{change_records}} c
    WHERE lower(c.action) IN ('insert', 'update', 'delete') AND regexp_full_match(c.id, '\d{1,18}')
)
SELECT id, user_id, post_id, status, event_time AS create_at, modify_at, note, action,
       received_at, topic, partition_id, msg_offset,
       coalesce(modify_at, floor(epoch(received_at))::BIGINT) AS changed_at,
       row_number() OVER (
           PARTITION BY id
           ORDER BY changed_at, list_position(['insert', 'update', 'delete'], action),
                    received_at, topic, partition_id, msg_offset
       ) AS change_no
FROM {{typed_records}}
