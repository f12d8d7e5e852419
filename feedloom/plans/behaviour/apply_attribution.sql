WITH used AS (
    SELECT * FROM {{clean_interactions}}
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT a.user_id, a.post_id, apply_time, count(c.event_time) AS clicks_before,
       max(c.event_time) AS click_time,
       first(c.uuid ORDER BY c.event_time DESC, c.uuid NULLS LAST) AS uuid,
       apply_time - click_time AS seconds_to_apply
FROM (
    SELECT DISTINCT user_id, post_id, event_time AS apply_time FROM used WHERE click_or_apply = 'apply'
) a
LEFT JOIN (SELECT * FROM used WHERE click_or_apply = 'click') c
    ON c.user_id = a.user_id AND c.post_id = a.post_id
   AND c.event_time BETWEEN apply_time - 604800 AND apply_time
GROUP BY a.user_id, a.post_id, apply_time
