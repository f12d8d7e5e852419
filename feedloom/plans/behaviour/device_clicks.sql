-- The different clicks that have a device and a time.
SELECT uuid, user_id, post_id, event_time
FROM {{clean_interactions}}
WHERE click_or_apply = 'click' AND uuid IS NOT NULL AND event_time IS NOT NULL
