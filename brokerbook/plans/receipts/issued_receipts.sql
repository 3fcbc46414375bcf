-- The receipts that the cancellation model scores, with their features and outcome.
-- Uses: receipt_history receipt_file_load
SELECT operation_code, bond_code, receipt_no, payment_form, split_flag, receipt_type,
       movement_date < DATE '2024-09-01' AS is_training, bool_or(event_code = 'AE') OVER receipt AS cancelled
FROM receipt_history JOIN receipt_file_load USING (row_id)
WHERE event_code IN ('E', 'AE')
WINDOW receipt AS (PARTITION BY operation_code, bond_code, receipt_no)
QUALIFY event_code = 'E' AND row_number() OVER (receipt ORDER BY event_code DESC, movement_date, row_id) = 1
