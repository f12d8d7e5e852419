-- The mended payloads take the place of `raw_messages`, and then pass through the usual extraction.
WITH found AS (
    SELECT *, regexp_extract(
               value, '(?s)"request_body"\s*:\s*"((?:[^"\\]|\\.)*)("?)', ['body', 'quote']
           ) AS part
    FROM {{feed_rejects}}
    WHERE reason = 'bad_json'
), mended AS MATERIALIZED (
    SELECT topic, partition_id, msg_offset, received_at, part.quote != '' AS whole_body,
           '{"request_body":"' || if(whole_body, part.body, regexp_replace(part.body, '&?[^&]*$', ''))
               || '"}' AS value
    FROM found
)
SELECT topic, partition_id, msg_offset, whole_body,
       uuid, user_id, post_id, 'click' AS click_or_apply, "time"
FROM (WITH raw_messages AS (FROM mended) FROM {{app_events}})
JOIN mended USING (topic, partition_id, msg_offset)
WHERE uuid != '-' AND "time" != '-'
