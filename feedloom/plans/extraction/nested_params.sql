WITH last_tokens AS (
    SELECT topic, partition_id, msg_offset,
           split_part(token, '=', 1) AS param, arg_max(token, token_no) AS whole
    FROM {{body_tokens}}
    WHERE NOT regexp_full_match(token, '=+')
    GROUP BY ALL
), cut AS (
    SELECT *, string_split(rtrim(whole, '='), '=') AS pieces FROM last_tokens
), fields AS (
    SELECT topic, partition_id, msg_offset, param,
           unnest(string_split(rtrim(whole, '@'), '@')) AS entry,
           generate_subscripts(string_split(rtrim(whole, '@'), '@'), 1) AS entry_no
    FROM cut
    WHERE len(pieces) > 2
)
SELECT topic, partition_id, msg_offset, param, NULL AS field, coalesce(pieces[2], '-') AS value
FROM cut
WHERE len(pieces) <= 2
UNION ALL
SELECT topic, partition_id, msg_offset, param, split_part(entry, '=', 1),
       coalesce(nullif(regexp_extract(arg_max(entry, entry_no), '(?s)=(.*)', 1), ''), '-')
FROM fields
GROUP BY ALL
