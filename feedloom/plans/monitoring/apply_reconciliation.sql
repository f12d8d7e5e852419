WITH compared AS (
    SELECT user_id, post_id, create_at, coalesce(n, 0) AS stored, coalesce(copies, 0) AS published
    FROM (SELECT user_id, post_id, create_at, count(*) AS n FROM applications GROUP BY ALL)
    FULL JOIN (
        SELECT user_id, post_id, event_time AS create_at, sum(copies)::BIGINT AS copies
        FROM {{clean_interactions}} WHERE click_or_apply = 'apply' GROUP BY ALL
    ) USING (user_id, post_id, create_at)
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND create_at IS NOT NULL
)
SELECT *, CASE WHEN stored = published THEN 'matched'
               WHEN stored = 0 THEN 'not_stored'
               WHEN published > stored THEN 'repeated'
               WHEN create_at < (SELECT epoch(min(published_at)) FROM feed_archive) THEN 'before_archive'
               ELSE 'lost' END AS outcome
FROM compared
