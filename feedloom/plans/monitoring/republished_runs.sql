WITH repeats AS (
    SELECT *, min(published_at) OVER (PARTITION BY value) AS original_at
    FROM (SELECT DISTINCT * FROM feed_archive WHERE value IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY published_at, partition_id, msg_offset) > 1
), runs AS (
    SELECT *, msg_offset - row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS run
    FROM repeats
)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, min(original_at) AS original_at, min(published_at) AS republished_at
FROM runs
GROUP BY partition_id, run
HAVING messages >= 3
