WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uuid ORDER BY event_time) AS idle
    FROM {{device_clicks}}
), numbered AS (
    SELECT *, 1 + count(*) FILTER (idle >= 1800) OVER (PARTITION BY uuid ORDER BY event_time) AS session_no
    FROM marked
)
SELECT uuid, session_no, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS clicks, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS users
FROM numbered
GROUP BY ALL
