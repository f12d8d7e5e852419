WITH last_events AS (
    SELECT received_at::DATE AS received_date,
           coalesce(top['platform'], '-') AS platform, coalesce(top['app_ver'], '-') AS app_ver
    FROM {{param_lookups}}
    WHERE top['device_token'] != '-'
    QUALIFY row_number() OVER (
        PARTITION BY received_date, top['device_token']
        ORDER BY received_at DESC, topic DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT *, devices / sum(devices) OVER (PARTITION BY received_date, platform) AS share
FROM (SELECT *, count(*) AS devices FROM last_events GROUP BY ALL)
