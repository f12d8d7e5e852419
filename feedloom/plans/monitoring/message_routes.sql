SELECT topic, received_at::DATE AS received_date,
       CASE WHEN value IS NULL THEN 'null_message'
            WHEN contains(value, 'request_body') AND contains(value, '__action') THEN 'both'
            WHEN contains(value, 'request_body') THEN 'app_log'
            WHEN contains(value, '__action') THEN 'change_record'
            ELSE 'neither' END AS route,
       count(*) AS messages,
       count(*) FILTER (contains(value, '__action') AND contains(upper(value), 'INSERT')) AS inserts
FROM raw_messages
GROUP BY ALL
