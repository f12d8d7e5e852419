-- Every move of a user from one post to another.
SELECT user_id, post_id AS source, lead(post_id) OVER w AS target
FROM (
    SELECT DISTINCT user_id, event_time, post_id
    FROM {{clean_interactions}}
    WHERE click_or_apply = 'click'
      AND user_id IS NOT NULL AND event_time IS NOT NULL AND post_id IS NOT NULL
)
WINDOW w AS (PARTITION BY user_id ORDER BY event_time, post_id)
QUALIFY target != source AND lead(event_time) OVER w - event_time < 1800
