SELECT received_at::DATE AS received_date, platform, app_ver, count(*) AS events,
       count(*) FILTER (uuid = '-') AS no_uuid,
       count(*) FILTER (user_id = '-') AS no_user_id,
       count(*) FILTER ("time" = '-') AS no_time,
       count(*) FILTER (page = '-') AS no_page,
       count(*) FILTER (post_id = '-') AS no_post_id,
       count(*) FILTER (atype = '-') AS no_atype,
       count(*) FILTER ('-' NOT IN (uuid, user_id, "time", page, post_id, atype)) AS complete
FROM {{app_events}} JOIN {{param_columns}} USING (topic, partition_id, msg_offset)
GROUP BY ALL
