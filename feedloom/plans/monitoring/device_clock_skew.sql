SELECT uuid, count(*) AS events, median(skew) AS median_skew,
       min(skew) AS min_skew, max(skew) AS max_skew
FROM (
    SELECT uuid, try_cast("time" AS BIGINT) - floor(epoch(received_at))::BIGINT AS skew
    FROM {{app_events}}
    WHERE uuid != '-' AND "time" != '-'
)
GROUP BY uuid
HAVING count(*) >= 5 AND abs(median_skew) > 120
