SELECT ['city_category', 'city', 'category', 'total'][grouping(city, category) + 1] AS level,
       city, category,
       count(*) FILTER (click_or_apply = 'click') AS clicks,
       count(*) FILTER (click_or_apply = 'apply') AS applies,
       count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts,
       applies / nullif(clicks, 0) AS apply_rate
FROM {{clean_interactions}} LEFT JOIN job_posts USING (post_id)
WHERE post_id IS NOT NULL
GROUP BY CUBE (city, category)
HAVING count(*) > 0
