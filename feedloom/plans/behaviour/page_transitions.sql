WITH page_views AS (
    SELECT DISTINCT uuid, try_cast("time" AS BIGINT) AS t, page
    FROM {{app_events}}
    WHERE '-' NOT IN (uuid, "time", page)
), steps AS (
    SELECT uuid, page AS from_page,
           CASE WHEN lead(t) OVER w - t < 1800 THEN lead(page) OVER w END AS to_page
    FROM page_views
    WINDOW w AS (PARTITION BY uuid ORDER BY t, page)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT uuid) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
