WITH used AS (
    SELECT * FROM {{typed_feed}}
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND event_time IS NOT NULL
), journeys AS (
    SELECT page, user_id, post_id, min(event_time) AS shown_at FROM used WHERE atype = 'show' GROUP BY ALL
), with_clicks AS (
    SELECT *, (
        SELECT min(event_time) FROM used c
        WHERE atype = 'click' AND c.page = j.page AND c.user_id = j.user_id AND c.post_id = j.post_id
          AND event_time >= shown_at
    ) AS clicked_at
    FROM journeys j
), with_applies AS (
    SELECT *, EXISTS (
        SELECT 1 FROM used a
        WHERE click_or_apply = 'apply' AND a.user_id = j.user_id AND a.post_id = j.post_id
          AND event_time - clicked_at BETWEEN 0 AND 86400
    ) AS has_applied
    FROM with_clicks j
)
SELECT page, count(*) AS shown, count(clicked_at) AS clicked, count(*) FILTER (has_applied) AS applied,
       clicked / shown AS click_rate, applied / nullif(clicked, 0) AS apply_rate
FROM with_applies
GROUP BY page
