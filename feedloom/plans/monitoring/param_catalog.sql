SELECT *, first_date > min(first_date) OVER () AS is_new, last_date < max(last_date) OVER () AS is_gone
FROM (
    SELECT param, field, count(*) AS messages, count(*) FILTER (p.value = '-') AS missing,
           count(DISTINCT nullif(p.value, '-')) AS distinct_values,
           min(received_at::DATE) AS first_date, max(received_at::DATE) AS last_date
    FROM {{nested_params}} p JOIN raw_messages USING (topic, partition_id, msg_offset)
    GROUP BY ALL
)
