WITH lives AS (
    SELECT min(post_id) FILTER (action = 'insert') AS post_id,
           min(changed_at) FILTER (action = 'insert') AS sent_at,
           min(changed_at) FILTER (action = 'update' AND status != 'sent') AS answered_at,
           least(answered_at, min(changed_at) FILTER (action = 'delete'), as_of) AS ended_at
    FROM (SELECT *, epoch(TIMESTAMP '2024-03-18')::BIGINT AS as_of FROM {{ordered_changes}})
    WHERE changed_at < as_of
    GROUP BY id, as_of
    HAVING sent_at IS NOT NULL
), waits AS (
    SELECT category, greatest(ended_at - sent_at, 0) // 3600 AS hours, answered_at = ended_at AS answer
    FROM lives LEFT JOIN job_posts USING (post_id)
), steps AS (
    SELECT s.category, s.hours, count(*) AS waiting,
           count(*) FILTER (w.hours = s.hours AND answer) AS answered
    FROM (SELECT DISTINCT category, hours FROM waits) s
    JOIN waits w ON w.category IS NOT DISTINCT FROM s.category AND w.hours >= s.hours
    GROUP BY ALL
)
SELECT *, product(1 - answered / waiting) OVER (PARTITION BY category ORDER BY hours) AS still_waiting
FROM steps
