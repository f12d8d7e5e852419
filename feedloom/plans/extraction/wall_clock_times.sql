-- The rows of the enclosing statement's `timed`, with `time_text` read as the timestamp `wall_clock`.
SELECT * EXCLUDE (n),
       make_timestamp(n[1], 1, 1, 0, 0, 0) + to_months(n[2] - 1) + to_days(n[3] - 1)
           + to_hours(n[4]) + to_minutes(n[5]) + to_seconds(n[6]) AS wall_clock
FROM (
    SELECT *,
           CASE WHEN regexp_matches(
               time_text, '^([ \t]*\d{1,4}-){2}[ \t]*\d{1,4} ([ \t]*\d{1,4}:){2}[ \t]*\d{1,4}(\D|$)'
           ) THEN regexp_extract_all(time_text, '\d+')[1:6]::INTEGER[] END AS n
    FROM timed
)
