-- One staged transaction, with its assignment, per paid service line.
-- Uses: service_commission_history live_classifiers live_codes
WITH paid AS (
    SELECT h.*, row_number() OVER (PARTITION BY batch, operation_code ORDER BY row_id) AS ordinal,
           if(n.code IS NULL, 'Spain', n.business_unit) AS business_unit
    FROM service_commission_history h
    LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = h.country_code::VARCHAR
    WHERE state = 'ENVIADA'
)
SELECT row_id, batch, operation_code AS order_id, closing_month AS line_no,
       movement_type::VARCHAR || movement_no || commission_type || printf('%03d', ordinal) AS subline,
       'Servicios' AS event_type, if(movement_type = 3, 'AC', 'C') AS event_code, collected_premium AS amount,
       collected_commission AS commission, 'EUR' AS currency, movement_date AS compensation_date,
       coalesce(p.code, operation_code[1:3]) AS product_id, h.business_unit, position_name,
       1::DECIMAL(7,4) AS broker_share
FROM paid h
LEFT JOIN live_classifiers p
    ON p.category = 'PRODUCT' AND p.modality = h.operation_code[1:3] AND p.business_unit = h.business_unit
   AND p.submodality IS NULL AND (p.policy_regex IS NULL OR regexp_matches(h.operation_code[4:11], p.policy_regex))
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY p.classifier_id) = 1
