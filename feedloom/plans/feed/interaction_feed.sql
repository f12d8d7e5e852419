SELECT * FROM {{click_records}} UNION ALL SELECT * FROM {{apply_records}}
