WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uuid ORDER BY event_time) AS idle
    FROM {{timely_records}}
    WHERE click_or_apply = 'click' AND uuid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (idle >= 1800) OVER (PARTITION BY uuid ORDER BY event_time) AS session_no
    FROM marked
)
SELECT uuid, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS clicks, count(post_id) AS post_clicks
FROM numbered
GROUP BY uuid, session_no
