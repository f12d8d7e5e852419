SELECT topic, partition_id, msg_offset, uuid, user_id, f.post_id, click_or_apply, "time",
       employer_id, city, category, hourly_wage,
       CASE WHEN post_number IS NULL THEN 'no_post'
            WHEN p.post_id IS NULL THEN 'unknown'
            WHEN received_at < published_at THEN 'unpublished'
            WHEN received_at >= closed_at THEN 'closed'
            ELSE 'open' END AS post_state
FROM (
    SELECT *, CASE WHEN regexp_full_match(post_id, '\d{1,18}') THEN post_id::BIGINT END AS post_number
    FROM {{traced_feed}}
) f
LEFT JOIN job_posts p ON p.post_id = post_number
