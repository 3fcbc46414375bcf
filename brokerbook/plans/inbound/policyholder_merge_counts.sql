-- What each policyholder delivery read, skipped, inserted and changed.
-- Uses: policyholder_writes
WITH deliveries AS (
    SELECT batch, loaded_at, count(*) AS line_count,
           count(*) FILTER ((len(f) = 12 AND f[3] <> '') IS NOT TRUE) AS skipped
    FROM (SELECT *, string_split(raw_line, ';') AS f FROM inbound_lines)
    WHERE starts_with(batch, 'HOLDER')
    GROUP BY ALL
)
SELECT d.*, count(*) FILTER (w.overwrites = 0) AS inserted, count(*) FILTER (w.overwrites > 0) AS changed
FROM deliveries d LEFT JOIN policyholder_writes w USING (batch, loaded_at)
GROUP BY ALL
