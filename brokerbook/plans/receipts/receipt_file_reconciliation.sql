-- Where every line of every file went.
-- Uses: accepted_receipt_lines receipt_file_load
SELECT f.batch, count(*) AS line_count,
       count(*) FILTER (a.row_id IS NULL) AS rejected,
       count(*) FILTER (a.is_repeat) AS repeated,
       count(*) FILTER (a.is_seen AND NOT a.is_repeat) AS already_seen,
       count(*) FILTER (o.state = 'ENVIADA' AND o.released_by IS NULL) AS direct_events,
       count(o.released_by) AS released,
       count(*) FILTER (o.state = 'PTE_EMIS') AS parked,
       count(*) FILTER (o.state = 'ENV_ORDER') AS order_only
FROM receipt_feed f
LEFT JOIN accepted_receipt_lines a ON a.row_id = f.row_id
LEFT JOIN receipt_file_load o ON o.row_id = f.row_id
GROUP BY f.batch
