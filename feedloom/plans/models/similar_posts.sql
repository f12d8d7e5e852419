WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY post_id) AS size FROM {{user_histories}}
), pairs AS (
    SELECT a.post_id, b.post_id AS similar_post_id, a.size * b.size AS product, count(*) AS shared_users
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.post_id != b.post_id
    GROUP BY ALL
    HAVING shared_users >= 2
)
SELECT post_id,
       (row_number() OVER (
           PARTITION BY post_id ORDER BY shared_users * shared_users / product DESC, similar_post_id
       ))::INTEGER AS rank,
       similar_post_id, shared_users, shared_users / sqrt(product) AS similarity
FROM pairs
QUALIFY rank <= 10
