WITH top_keys AS (
    SELECT topic, partition_id, msg_key AS top_key, count(*) AS uses
    FROM raw_messages
    WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY uses DESC, top_key) = 1
), loads AS (
    SELECT topic, partition_id, count(*) AS messages,
           coalesce(sum(strlen(value)), 0)::BIGINT AS payload_bytes,
           count(DISTINCT msg_key) AS distinct_keys
    FROM raw_messages GROUP BY ALL
)
SELECT topic, partition_id, messages, payload_bytes,
       messages / sum(messages) OVER (PARTITION BY topic) AS topic_share,
       distinct_keys, top_key, coalesce(uses, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (topic, partition_id)
