SELECT topic, partition_id, msg_offset,
       coalesce(top['platform'], '-') AS platform,
       coalesce(top['app_ver'], '-') AS app_ver,
       coalesce(top['kw'], '-') AS kw,
       coalesce(top['device_token'], '-') AS device_token,
       coalesce(grouped['dmch&pn'], '-') AS pn,
       coalesce(grouped['dmch&city'], '-') AS city,
       coalesce(grouped['dmalog&pos'], '-') AS pos,
       coalesce(grouped['dmalog&ranker'], '-') AS ranker
FROM {{param_lookups}}
