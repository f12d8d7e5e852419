WITH active AS (
    SELECT user_id, date_trunc('week', event_date)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM {{clean_interactions}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT user_id) AS users, cohort_size, users / cohort_size AS retention
FROM active
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
