-- Each pending replay request with the movement that it names.
-- Uses: receipt_history
SELECT request_id, row_id, batch, operation_code, receipt_no, movement_type, status_code, risk_amount,
       count(*) OVER (PARTITION BY row_id) AS request_count
FROM reprocess_requests JOIN receipt_history ON row_id = feed_row_id
WHERE status = 'PENDIENTE' AND ends_with(kind, '-NOCAR')
