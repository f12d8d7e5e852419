SELECT post_id, event_time // 3600 * 3600 AS window_start,
       count(*) FILTER (click_or_apply = 'click') AS clicks,
       count(*) FILTER (click_or_apply = 'apply') AS applies
FROM {{timely_records}}
WHERE post_id IS NOT NULL
GROUP BY ALL
