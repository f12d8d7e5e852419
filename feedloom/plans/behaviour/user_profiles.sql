WITH touches AS (
    SELECT i.*, category FROM {{clean_interactions}} i LEFT JOIN job_posts USING (post_id)
    WHERE user_id IS NOT NULL
), favourites AS (
    SELECT user_id, category AS top_category
    FROM touches
    WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id,
       count(*) FILTER (click_or_apply = 'click') AS clicks,
       count(*) FILTER (click_or_apply = 'apply') AS applies,
       count(DISTINCT post_id) AS posts, count(DISTINCT uuid) AS devices,
       count(DISTINCT event_date) AS active_days,
       min(event_time) AS first_time, max(event_time) AS last_time, top_category
FROM touches LEFT JOIN favourites USING (user_id)
GROUP BY ALL
