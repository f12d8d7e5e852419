WITH objects AS (
    SELECT published_at,
           list_reverse(json_keys(doc)) AS names,
           list_reverse(json_extract_string(doc, '$.*')) AS texts
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(value) THEN value END AS doc FROM feed_archive)
    WHERE json_type(doc) = 'OBJECT'
), records AS (
    SELECT published_at,
           texts[list_position(names, 'uuid')] AS uuid,
           texts[list_position(names, 'user_id')] AS user_id,
           texts[list_position(names, 'post_id')] AS post_id,
           texts[list_position(names, 'click_or_apply')] AS click_or_apply,
           texts[list_position(names, 'time')] AS "time"
    FROM objects
    WHERE click_or_apply IN ('click', 'apply')
)
SELECT uuid, user_id, post_id, click_or_apply, event_time,
       make_timestamp(event_time * 1000000)::DATE AS event_date,
       count(*) AS copies, min(published_at) AS first_seen_at
FROM {{typed_records}}
GROUP BY ALL
