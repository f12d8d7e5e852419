WITH searches AS (
    SELECT kw, uuid, atype,
           regexp_replace(regexp_replace(kw, '([^+ ])\+([^+ ])', '\1 \2', 'g'),
                          '([^+ ])\+([^+ ])', '\1 \2', 'g') AS spaced,
           CASE WHEN regexp_full_match(kw, '([^%]|%[0-9A-Fa-f]{2})*')
                THEN url_decode(replace(spaced, '+', '%2B')) ELSE spaced END AS words
    FROM {{app_events}} JOIN {{param_columns}} USING (topic, partition_id, msg_offset)
    WHERE kw != '-'
)
SELECT lower(trim(regexp_replace(words, '[ \t\r\n]+', ' ', 'g'), ' ')) AS term,
       count(DISTINCT kw) AS spellings, count(*) AS events,
       count(DISTINCT nullif(uuid, '-')) AS devices,
       count(*) FILTER (atype = 'show') AS shows, count(*) FILTER (atype = 'click') AS clicks,
       clicks / nullif(shows, 0) AS click_rate
FROM searches
GROUP BY term
HAVING term != ''
