SELECT uuid, user_id, post_id, click_or_apply, "time"
FROM {{traced_feed}}
WHERE page = '/jianzhi/index/' AND atype = 'click' AND post_id != '-' OR lower(action) = 'insert'
