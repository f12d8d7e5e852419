WITH counted AS (
    SELECT topic, date_trunc('hour', received_at) AS hour_start, count(*) AS messages
    FROM raw_messages GROUP BY ALL
), hourly AS (
    SELECT topic, hour_start, coalesce(messages, 0) AS messages
    FROM (
        SELECT topic, unnest(
            (SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM counted)
        ) AS hour_start
        FROM (SELECT DISTINCT topic FROM counted)
    )
    LEFT JOIN counted USING (topic, hour_start)
), compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) >= 3 THEN median(e.messages) END
        FROM hourly e
        WHERE e.topic = h.topic AND hour(e.hour_start) = hour(h.hour_start)
          AND date_diff('day', e.hour_start, h.hour_start) BETWEEN 1 AND 7
    ) AS baseline
    FROM hourly h
)
SELECT *, CASE WHEN messages < baseline / 4 THEN 'low'
               WHEN messages > baseline * 2 THEN 'high'
               ELSE 'none' END AS alert
FROM compared
