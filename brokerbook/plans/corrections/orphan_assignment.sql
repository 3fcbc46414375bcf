-- Transactions that were loaded without a broker, with the broker that their request names.
SELECT request_id, order_id, line_no, subline, event_code, movement_type, status_code, amount,
       new_date AS compensation_date, new_position_name AS position_name, 1::DECIMAL(7,4) AS broker_share,
       new_rate AS special_rate, receipt_type, receipt_type_desc, case_code
FROM reprocess_requests JOIN premium_txns USING (txn_id)
WHERE status = 'PENDIENTE' AND ends_with(kind, '-SINMED')
  AND new_position_name IN (SELECT b.position_name FROM brokers b)
