WITH known AS (
    SELECT * FROM {{user_histories}}
), offered AS (
    SELECT post_id, count(*) AS audience
    FROM known JOIN job_posts USING (post_id)
    WHERE closed_at IS NULL OR closed_at > TIMESTAMP '2024-03-04'
    GROUP BY post_id
), lists AS (
    SELECT 'similar' AS method, user_id, rank, post_id FROM {{post_recommendations}}
    UNION ALL
    SELECT 'popular', user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY audience DESC, post_id) AS rank, post_id
    FROM (FROM (SELECT DISTINCT user_id FROM known), offered) ANTI JOIN known USING (user_id, post_id)
    QUALIFY rank <= 10
), targets AS (
    SELECT DISTINCT user_id, post_id, click_or_apply, unnest(['similar', 'popular']) AS method
    FROM {{typed_feed}} ANTI JOIN known USING (user_id, post_id)
    WHERE post_id IS NOT NULL AND user_id IN (SELECT user_id FROM known)
), judged AS (
    SELECT method, click_or_apply, user_id, count(*) AS wanted, count(rank) AS hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM targets LEFT JOIN lists USING (method, user_id, post_id)
    GROUP BY ALL
), variety AS (
    SELECT method, click_or_apply, count(DISTINCT post_id) AS posts
    FROM judged LEFT JOIN lists USING (method, user_id)
    GROUP BY ALL
), ideals AS (
    SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS ideal FROM range(1, 11) places(n)
)
SELECT method, click_or_apply, count(*) AS users, posts, avg((hits > 0)::INTEGER) AS hit_rate,
       avg(hits / wanted) AS recall, avg(gain / ideal) AS ndcg
FROM judged JOIN variety USING (method, click_or_apply) JOIN ideals ON n = least(wanted, 10)
GROUP BY method, click_or_apply, posts
