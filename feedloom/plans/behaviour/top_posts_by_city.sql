SELECT city, week_start,
       (row_number() OVER (
           PARTITION BY city, week_start ORDER BY applicants DESC, clickers DESC, post_id
       ))::INTEGER AS rank,
       post_id, title, applicants, clickers
FROM (
    SELECT city, date_trunc('week', event_date)::DATE AS week_start, post_id, title,
           count(DISTINCT user_id) FILTER (click_or_apply = 'apply') AS applicants,
           count(DISTINCT user_id) FILTER (click_or_apply = 'click') AS clickers
    FROM {{clean_interactions}} JOIN job_posts USING (post_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
