-- The opposite events that cancel credited transactions of closed months.
-- Uses: requested_changes
SELECT request_id, order_id, line_no, subline[1:7] || '9' || subline[9:13] AS subline,
       CASE c.event_code WHEN 'E' THEN 'AE' WHEN 'C' THEN 'AC' WHEN 'AC' THEN 'C' WHEN 'AE' THEN 'E'
            ELSE c.event_code END AS event_code,
       CASE c.event_code WHEN 'E' THEN '12' WHEN 'C' THEN '60' WHEN 'AC' THEN '13' WHEN 'AE' THEN '15'
            ELSE movement_type END AS movement_type,
       CASE c.event_code WHEN 'E' THEN '23' WHEN 'C' THEN '21' WHEN 'AC' THEN '22' WHEN 'AE' THEN '21'
            ELSE status_code END AS status_code,
       amount, new_date AS compensation_date, position_name, broker_share, old_rate AS special_rate,
       new_receipt_type AS receipt_type,
       receipt_type_desc || ' - ' || new_receipt_desc || ' NEGATIVO' AS receipt_type_desc, case_code
FROM requested_changes c
WHERE credited AND closed
