WITH fields AS (
    SELECT topic, partition_id, msg_offset,
           any_value(value) FILTER (param = 'trial' AND coalesce(field, 'trial') = 'trial') AS trial,
           if(bool_or(param = 'trial' AND field IS NULL),
              any_value(value) FILTER (param = 'arm' AND field IS NULL),
              any_value(value) FILTER (param = 'trial' AND field = 'arm')) AS arm
    FROM {{nested_params}}
    GROUP BY ALL
), assigned AS (
    SELECT trial, min(arm) AS arm, bool_or(atype = 'click') AS clicked
    FROM fields JOIN {{app_events}} USING (topic, partition_id, msg_offset)
    WHERE uuid != '-' AND trial != '-' AND arm != '-'
    GROUP BY trial, uuid
    HAVING count(DISTINCT arm) = 1
), arms AS (
    SELECT trial, arm, count(*) AS devices, count(*) FILTER (clicked) AS clickers,
           clickers / devices AS click_rate
    FROM assigned
    GROUP BY trial, arm
), compared AS (
    SELECT a.*, a.click_rate - c.click_rate AS lift, 1 / a.devices + 1 / c.devices AS weight,
           (a.clickers + c.clickers) / (a.devices + c.devices) AS pooled
    FROM arms a
    LEFT JOIN (
        FROM arms WHERE arm IN ('control', 'a') QUALIFY arm = max(arm) OVER (PARTITION BY trial)
    ) c ON a.trial = c.trial AND a.arm != c.arm
)
SELECT * EXCLUDE (weight, pooled), lift / nullif(sqrt(pooled * (1 - pooled) * weight), 0) AS z_score
FROM compared
