SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY devices DESC, post_id))::INTEGER AS rank,
       post_id, devices
FROM (
    SELECT window_start, post_id, count(DISTINCT uuid) AS devices
    FROM (
        SELECT date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start, post_id, uuid
        FROM {{typed_feed}}
        WHERE click_or_apply = 'click' AND uuid IS NOT NULL AND post_id IS NOT NULL
    )
    GROUP BY ALL
)
QUALIFY rank <= 10
