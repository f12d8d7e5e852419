SELECT topic, partition_id, msg_offset, value FROM raw_messages WHERE contains(value, 'request_body')
