-- Each pair of a user and a post that they touched.
SELECT DISTINCT user_id, post_id
FROM {{clean_interactions}}
WHERE user_id IS NOT NULL AND post_id IS NOT NULL
