-- The collections that still wait for their issue on 2024-12-16.
-- Uses: receipt_file_load receipt_history
SELECT h.operation_code, h.risk_code, h.currency_code, count(*) AS parked_rows,
       sum(h.risk_amount)::DECIMAL(28,3) AS parked_amount, min(h.batch) AS first_batch,
       (DATE '2024-12-16' - min(h.movement_date))::INT AS days_waiting,
       EXISTS (SELECT 1 FROM receipt_history i
               WHERE i.movement_type = 15 AND i.status_code = 22
                 AND i.operation_code = h.operation_code AND i.risk_code = h.risk_code) AS had_earlier_issue
FROM receipt_history h JOIN receipt_file_load o USING (row_id)
WHERE o.state = 'PTE_EMIS'
GROUP BY h.operation_code, h.risk_code, h.currency_code
