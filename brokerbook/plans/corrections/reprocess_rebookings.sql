-- Transactions of closed months, booked again.
-- Uses: requested_changes
SELECT request_id, order_id, line_no, if(credited, subline[1:7] || '8' || subline[9:13], subline) AS subline,
       event_code, movement_type, status_code, amount, new_date AS compensation_date,
       if(new_position_name IN (SELECT b.position_name FROM brokers b), new_position_name, position_name)
           AS position_name,
       broker_share, new_rate AS special_rate, if(credited, new_receipt_type, receipt_type) AS receipt_type,
       receipt_type_desc || if(credited, ' - ' || new_receipt_desc, '') AS receipt_type_desc, case_code
FROM requested_changes
WHERE closed
