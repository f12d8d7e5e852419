-- The request parameters of every app log.
SELECT topic, partition_id, msg_offset, received_at,
       texts[list_position(names, 'request_body')] AS body
FROM {{message_members}}
WHERE contains(value, 'request_body') AND body IS NOT NULL
