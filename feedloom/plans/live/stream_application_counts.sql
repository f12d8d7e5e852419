SELECT post_id, status, count(*) AS applications FROM {{applications_merge}} GROUP BY ALL
