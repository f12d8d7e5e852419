WITH held AS (
    SELECT 'history' AS store, NULL::BIGINT AS id, uuid, user_id, post_id,
           click_or_apply AS label, event_time, copies, NULL::INTEGER AS rank
    FROM {{interaction_history_merge}}
    UNION ALL
    SELECT 'applications', id, NULL, user_id, post_id, status, create_at, NULL, NULL
    FROM {{applications_merge}}
    UNION ALL
    SELECT 'recent_posts', NULL, NULL, user_id, post_id, last_action, last_time, NULL, rank
    FROM {{stream_user_recent_posts}}
)
SELECT * FROM held ANTI JOIN erasure_requests USING (user_id)
