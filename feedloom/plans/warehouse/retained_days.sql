-- What becomes of each landed day when group feed_main is waited for and 16 March is still recent.
WITH days AS (
    SELECT topic, received_date, count(*) AS landed, coalesce(sum(strlen(value)), 0) AS bytes,
           CASE WHEN received_date >= DATE '2024-03-16' THEN 'recent'
                WHEN bool_or(next_offset IS NULL OR msg_offset >= next_offset) THEN 'unread'
                ELSE 'expired' END AS state
    FROM {{raw_message_landing}}
    LEFT JOIN (SELECT * FROM {{latest_commits}} WHERE group_id = 'feed_main')
        USING (topic, partition_id)
    GROUP BY topic, received_date
)
SELECT topic, received_date, state, landed,
       if(state = 'expired', 0, landed)::BIGINT AS messages,
       if(state = 'expired', 0, bytes)::BIGINT AS payload_bytes
FROM days
