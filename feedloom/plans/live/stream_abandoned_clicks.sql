SELECT user_id, post_id, event_time AS click_time
FROM {{timely_records}}
WHERE atype = 'click' AND user_id IS NOT NULL AND post_id IS NOT NULL
EXCEPT
SELECT user_id, post_id, click_time FROM {{stream_click_apply_pairs}}
