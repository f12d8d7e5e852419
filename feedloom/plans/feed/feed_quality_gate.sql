WITH tallies AS (
    SELECT received_at, 'message' AS kind FROM raw_messages
    UNION ALL SELECT received_at, 'reject' FROM {{feed_rejects}}
    UNION ALL SELECT received_at, 'record' FROM {{traced_feed}}
)
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) FILTER (kind = 'message') AS messages,
       count(*) FILTER (kind = 'reject') AS rejects,
       rejects * 20 <= messages AS passed,
       CASE WHEN passed THEN count(*) FILTER (kind = 'record') ELSE 0 END AS published
FROM tallies
GROUP BY 1
