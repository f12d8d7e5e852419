WITH considered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {{user_histories}} QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_posts,
       shared_posts / (a.size + b.size - shared_posts) AS similarity
FROM considered a JOIN considered b ON a.post_id = b.post_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * shared_posts >= 2 * (a.size + b.size - shared_posts)
