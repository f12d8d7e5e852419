WITH timed AS (
    SELECT topic, partition_id, msg_offset, coalesce(top['time'], '-') AS time_text
    FROM {{param_lookups}}
)
SELECT topic, partition_id, msg_offset, time_text,
       coalesce(epoch(wall_clock)::BIGINT::VARCHAR, '-') AS epoch_utc,
       coalesce(epoch(timezone('Asia/Shanghai', wall_clock))::BIGINT::VARCHAR, '-') AS epoch_shanghai
FROM {{wall_clock_times}}
