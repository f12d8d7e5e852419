SELECT * FROM {{app_events}} WHERE page = '/jianzhi/index/' AND atype = 'click' AND post_id != '-'
