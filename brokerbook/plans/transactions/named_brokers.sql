-- The broker behind each position name: that with the lowest id.
SELECT * FROM brokers
WHERE position_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY position_name ORDER BY position_id) = 1
