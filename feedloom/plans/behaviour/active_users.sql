WITH activity AS (
    SELECT DISTINCT user_id, event_date, click_or_apply,
           min(event_date) OVER (PARTITION BY user_id) AS first_date
    FROM {{clean_interactions}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT d.event_date,
       count(DISTINCT user_id) FILTER (a.event_date = d.event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (a.event_date > d.event_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT user_id) FILTER (first_date = d.event_date) AS new_users,
       count(DISTINCT user_id) FILTER (a.event_date = d.event_date AND click_or_apply = 'apply')
           AS applicants
FROM (SELECT DISTINCT event_date FROM activity) d
JOIN activity a ON a.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY ALL
