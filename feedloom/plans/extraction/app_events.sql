WITH timed AS (
    SELECT *, top['time'] AS time_text FROM {{param_lookups}}
)
SELECT topic, partition_id, msg_offset, received_at,
       coalesce(top['device_token'], '-') AS uuid,
       coalesce(top['dmuser'], '-') AS user_id,
       coalesce(epoch(wall_clock)::BIGINT::VARCHAR, '-') AS "time",
       coalesce(grouped['dmch&dmch'], '-') AS page,
       coalesce(grouped['dmalog&post_id'], '-') AS post_id,
       coalesce(grouped['dmalog&atype'], '-') AS atype
FROM {{wall_clock_times}}
