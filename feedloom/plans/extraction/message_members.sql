-- The raw messages that are JSON objects, with their top-level members from last to first.
SELECT *,
       list_reverse(json_keys(doc)) AS names,
       list_reverse(json_extract_string(doc, '$.*')) AS texts
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM raw_messages)
WHERE json_type(doc) = 'OBJECT'
