-- The rows of the enclosing statement's `records`, with typed ids and `time` as `event_time`.
WITH timed AS (
    SELECT * EXCLUDE ("time"), "time" AS time_text FROM records
), in_seconds AS (
    SELECT * EXCLUDE (time_text, wall_clock),
           CASE WHEN regexp_full_match(time_text, '\d{1,10}') THEN time_text::BIGINT
                ELSE epoch(wall_clock)::BIGINT END AS event_time
    FROM {{wall_clock_times}}
)
SELECT * REPLACE (
    nullif(nullif(uuid, ''), '-') AS uuid,
    CASE WHEN regexp_full_match(user_id, '\d{1,18}') THEN user_id::BIGINT END AS user_id,
    CASE WHEN regexp_full_match(post_id, '\d{1,18}') THEN post_id::BIGINT END AS post_id,
    CASE WHEN event_time BETWEEN 1 AND 9999999999 THEN event_time END AS event_time
)
FROM in_seconds
