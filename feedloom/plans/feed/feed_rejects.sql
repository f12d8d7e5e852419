SELECT topic, partition_id, msg_offset, m.received_at,
       CASE WHEN m.value IS NULL THEN 'null_message'
            WHEN o.doc IS NULL AND (
                contains(m.value, 'request_body')
                OR contains(m.value, '__action') AND contains(upper(m.value), 'INSERT')
            ) THEN 'bad_json'
            WHEN contains(m.value, 'request_body')
                AND texts[list_position(names, 'request_body')] IS NULL THEN 'no_request_body'
       END AS reason,
       m.value
FROM raw_messages m LEFT JOIN {{message_members}} o USING (topic, partition_id, msg_offset)
WHERE reason IS NOT NULL
