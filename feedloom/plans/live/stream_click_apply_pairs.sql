WITH used AS (SELECT * FROM {{timely_records}})
SELECT DISTINCT user_id, post_id, c.event_time AS click_time, a.event_time AS apply_time,
       a.event_time - c.event_time AS seconds_to_apply
FROM used c JOIN used a USING (user_id, post_id)
WHERE c.click_or_apply = 'click' AND a.click_or_apply = 'apply' AND seconds_to_apply BETWEEN 0 AND 3600
