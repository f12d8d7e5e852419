SELECT topic, partition_id, msg_offset, received_at,
       texts[list_position(names, '__action')] AS action,
       texts[list_position(names, 'id')] AS id,
       texts[list_position(names, 'user_id')] AS user_id,
       texts[list_position(names, 'post_id')] AS post_id,
       texts[list_position(names, 'status')] AS status,
       texts[list_position(names, 'create_at')] AS create_at,
       texts[list_position(names, 'modify_at')] AS modify_at,
       texts[list_position(names, 'note')] AS note,
       contains(upper(value), 'INSERT') AS is_apply
FROM {{message_members}}
WHERE contains(value, '__action')
