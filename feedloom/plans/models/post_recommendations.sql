WITH histories AS (
    SELECT * FROM {{user_histories}}
), candidates AS (
    SELECT user_id, similar_post_id AS post_id, sum(shared_users)::BIGINT AS score, count(*) AS sources
    FROM histories JOIN {{similar_posts}} USING (post_id)
    GROUP BY user_id, similar_post_id
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id))::INTEGER AS rank,
       post_id, score, sources
FROM candidates ANTI JOIN histories USING (user_id, post_id)
WHERE post_id IN (SELECT post_id FROM job_posts WHERE closed_at IS NULL OR closed_at > TIMESTAMP '2024-03-04')
QUALIFY rank <= 10
