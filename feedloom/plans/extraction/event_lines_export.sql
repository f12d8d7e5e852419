SELECT topic, partition_id, msg_offset,
       array_to_string([uuid, user_id, "time", page, post_id, atype], chr(9)) || chr(9) AS line,
       NOT regexp_matches(uuid || user_id || "time" || page || post_id || atype, '[\t\r\n]') AS safe
FROM {{app_events}}
