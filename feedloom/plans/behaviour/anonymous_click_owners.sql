WITH clicks AS (SELECT * FROM {{device_clicks}})
SELECT a.uuid, a.event_time, a.post_id, o.user_id AS owner_id, o.event_time - a.event_time AS gap_seconds
FROM (SELECT * FROM clicks WHERE user_id IS NULL) a
LEFT JOIN (SELECT * FROM clicks WHERE user_id IS NOT NULL) o
    ON o.uuid = a.uuid AND o.event_time BETWEEN a.event_time - 1800 AND a.event_time + 1800
QUALIFY row_number() OVER (
    PARTITION BY a.uuid, a.event_time, a.post_id ORDER BY abs(gap_seconds), gap_seconds, owner_id
) = 1
