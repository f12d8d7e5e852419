SELECT topic, partition_id, msg_offset, uuid, try_cast(e."time" AS BIGINT) AS "time",
       least(try_cast(e."time" AS BIGINT) - floor(median_skew), floor(epoch(received_at)))::BIGINT
           AS corrected_time
FROM {{app_events}} e JOIN {{device_clock_skew}} USING (uuid)
WHERE e."time" != '-'
