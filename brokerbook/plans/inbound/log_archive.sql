-- Every log row with the table that holds it once the week before 2024-01-30 is archived.
SELECT if(ts >= TIMESTAMP '2024-01-23 00:00:00', 'history', 'live') AS store, event_id, ts, user_id, event_type
FROM events
