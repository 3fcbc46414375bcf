-- Every early collection ends as it does in the batch load.
-- Uses: receipt_history receipt_file_load
SELECT h.row_id, h.operation_code, h.risk_code, h.risk_amount, h.batch AS parked_batch, o.state, o.released_by,
       CASE WHEN o.released_by IS NOT NULL THEN o.batch END AS released_batch
FROM receipt_history h JOIN receipt_file_load o USING (row_id)
WHERE h.movement_type = 13 AND h.status_code = 12
