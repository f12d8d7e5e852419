SELECT uuid, user_id, post_id, 'click' AS click_or_apply, "time" FROM {{app_events}}
