SELECT uuid, user_id, post_id, click_or_apply, event_time,
       make_timestamp(event_time * 1000000)::DATE AS event_date,
       sum(copies)::BIGINT AS copies, min(first_seen_at) AS first_seen_at
FROM (
    SELECT * EXCLUDE (event_date) FROM {{clean_interactions}}
    UNION ALL
    SELECT uuid, user_id, post_id, click_or_apply, event_time, 1, received_at FROM {{typed_feed}}
)
GROUP BY ALL
