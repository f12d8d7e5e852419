SELECT post_id, event_date,
       count(*) FILTER (click_or_apply = 'click') AS clicks,
       count(*) FILTER (click_or_apply = 'apply') AS applies,
       count(DISTINCT user_id) AS users, count(DISTINCT uuid) AS devices
FROM {{clean_interactions}}
WHERE post_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
