SELECT *, received_at::DATE AS received_date FROM raw_messages
