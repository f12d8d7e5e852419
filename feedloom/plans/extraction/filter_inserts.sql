SELECT * FROM {{route_change_records}} WHERE contains(upper(value), 'INSERT')
