-- The typed feed records of the raw messages, with their arrival in epoch seconds.
WITH records AS (
    SELECT *, floor(epoch(received_at))::BIGINT AS received FROM {{traced_feed}}
)
SELECT * FROM {{typed_records}}
