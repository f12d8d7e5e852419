SELECT '{' || concat_ws(
           ',',
           '"uuid":' || to_json(uuid),
           '"user_id":' || to_json(user_id),
           '"post_id":' || to_json(post_id),
           '"click_or_apply":' || to_json(click_or_apply),
           '"time":' || to_json("time")
       ) || '}' AS value
FROM {{interaction_feed}}
