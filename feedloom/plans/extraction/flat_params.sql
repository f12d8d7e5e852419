SELECT topic, partition_id, msg_offset,
       split_part(token, '=', 1) AS param,
       coalesce(nullif(regexp_extract(arg_max(token, token_no), '(?s)=(.*)', 1), ''), '-') AS value
FROM {{body_tokens}}
GROUP BY ALL
