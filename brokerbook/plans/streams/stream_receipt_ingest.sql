-- The streamed history equals the batch history.
-- Uses: receipt_history
SELECT row_id, batch, operation_code, bond_code, receipt_no, movement_no, levy_code, risk_code, movement_type,
       status_code, movement_date, risk_amount
FROM receipt_history
