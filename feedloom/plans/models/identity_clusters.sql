WITH RECURSIVE links AS (
    SELECT DISTINCT uuid, user_id FROM {{clean_interactions}}
), neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (uuid)
), reach (user_id, root) AS (
    SELECT DISTINCT user_id, user_id FROM links WHERE user_id IS NOT NULL
    UNION
    SELECT other, root FROM reach JOIN neighbours USING (user_id) WHERE other > root
), members AS (
    SELECT 'user' AS kind, user_id::VARCHAR AS member, 'user:' || min(root) AS cluster_id
    FROM reach GROUP BY user_id
    UNION ALL
    SELECT 'device', uuid, coalesce('user:' || min(root), 'device:' || uuid)
    FROM links LEFT JOIN reach USING (user_id) WHERE uuid IS NOT NULL GROUP BY uuid
)
SELECT *, count(*) FILTER (kind = 'user') OVER same AS users,
       count(*) FILTER (kind = 'device') OVER same AS devices
FROM members
WINDOW same AS (PARTITION BY cluster_id)
