SELECT * REPLACE (CASE WHEN score < 1e-12 THEN 0 ELSE score END AS score)
FROM (
    SELECT user_id, post_id,
           count(*) FILTER (click_or_apply = 'click') AS clicks,
           count(*) FILTER (click_or_apply = 'apply') AS applies,
           max(event_time) AS last_time,
           sum(if(click_or_apply = 'apply', 5, 1) * pow(0.5, (1709510400 - event_time) / 604800)) AS score
    FROM {{clean_interactions}}
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND event_time < 1709510400
    GROUP BY ALL
)
