-- The streamed states equal the batch states.
-- Uses: receipt_latest_state
SELECT operation_code, bond_code, receipt_no, movement_no, movement_type, status_code, status_date, total_amount,
       collected_amount
FROM receipt_latest_state
