-- Bytes beyond ASCII can only be trailing text, so a question mark stands in for each.
WITH timed AS (
    SELECT e.*,
           CASE WHEN e."time" = '-' AND regexp_full_match(t.time_text, '([^%]|%[0-9A-Fa-f]{2})*')
                THEN url_decode(
                    regexp_replace(replace(t.time_text, '+', ' '), '%[89A-Fa-f][0-9A-Fa-f]', '?', 'g')
                )
           END AS time_text
    FROM {{app_events}} e JOIN {{epoch_seconds}} t USING (topic, partition_id, msg_offset)
)
SELECT topic, partition_id, msg_offset, received_at::DATE AS received_date, uuid, user_id,
       coalesce(epoch(wall_clock)::BIGINT::VARCHAR, "time") AS "time", page, post_id, atype,
       wall_clock IS NOT NULL AS repaired
FROM {{wall_clock_times}}
