WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY uuid ORDER BY event_time RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
    ) AS burst
    FROM {{device_clicks}}
)
SELECT uuid, max(burst) AS peak_clicks, first(event_time ORDER BY burst DESC, event_time) AS peak_start,
       count(*) AS clicks, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM bursts) AS click_share
FROM bursts
GROUP BY uuid
HAVING peak_clicks >= 30
