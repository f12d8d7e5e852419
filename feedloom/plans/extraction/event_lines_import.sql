SELECT file_name, line_no,
       p[1] AS uuid, p[2] AS user_id, p[3] AS "time", p[4] AS page, p[5] AS post_id, p[6] AS atype,
       (len(p) = 6 OR len(p) = 7 AND p[7] = '') AND NOT list_contains(p[1:6], '') AS well_formed
FROM (SELECT DISTINCT file_name, line_no, string_split(line, chr(9)) AS p FROM event_lines)
