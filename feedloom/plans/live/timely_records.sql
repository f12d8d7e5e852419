-- The typed feed records whose time is from a day before to ten minutes after their arrival.
SELECT * FROM {{typed_feed}} WHERE event_time - received BETWEEN -86400 AND 600
