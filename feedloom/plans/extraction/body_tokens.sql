-- The numbered tokens of every app log.
SELECT topic, partition_id, msg_offset,
       unnest(string_split(rtrim(body, '&'), '&')) AS token,
       generate_subscripts(string_split(rtrim(body, '&'), '&'), 1) AS token_no
FROM {{app_logs}}
WHERE NOT regexp_full_match(body, '&+')
