-- Transactions of the open month, restated in place.
-- Uses: requested_changes
SELECT request_id, order_id, line_no, subline, event_code, movement_type, status_code, amount, compensation_date,
       if(new_position_name IN (SELECT b.position_name FROM brokers b), new_position_name, position_name)
           AS position_name,
       broker_share, new_rate AS special_rate, receipt_type, receipt_type_desc, case_code
FROM requested_changes
WHERE NOT closed
