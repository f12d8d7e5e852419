SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY last_time DESC, post_id))::INTEGER AS rank,
       post_id, last_time, last_action
FROM (
    SELECT user_id, post_id, max(event_time) AS last_time,
           first(click_or_apply ORDER BY event_time DESC, click_or_apply) AS last_action
    FROM {{typed_feed}}
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND event_time <= received + 600
    GROUP BY ALL
)
QUALIFY rank <= 20
