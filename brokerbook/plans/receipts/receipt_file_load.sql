-- Every movement's outcome after all files have run.
-- Uses: receipt_history
WITH outcomes AS (
    SELECT h.row_id, if(i.row_id IS NULL, h, i) AS booking, i.row_id AS released_by, h.risk_amount,
           CASE WHEN h.movement_type || ',' || h.status_code IN ('15,21', '15,22', '21,21', '51,21', '70,21') THEN 'E'
                WHEN h.movement_type = 13 AND h.status_code = 22 OR i.row_id IS NOT NULL THEN 'C'
                WHEN h.movement_type = 16 AND h.status_code = 24 THEN 'CP'
                WHEN h.movement_type || ',' || h.status_code IN ('12,23', '53,23', '55,23', '62,11') THEN 'AE'
                WHEN h.movement_type = 60 AND h.status_code = 21 THEN 'AC' END AS event_code,
           h.movement_type = 13 AND h.status_code = 12 AS early
    FROM receipt_history h
    LEFT JOIN receipt_history i
        ON h.movement_type = 13 AND h.status_code = 12 AND i.movement_type = 15 AND i.status_code = 22
       AND i.operation_code = h.operation_code AND i.risk_code = h.risk_code AND i.batch >= h.batch
    QUALIFY row_number() OVER (PARTITION BY h.row_id
        ORDER BY i.batch, i.bond_code NULLS FIRST, i.receipt_no, i.movement_no NULLS FIRST, i.row_id) = 1
)
SELECT row_id, booking.batch, booking.operation_code[1:11] || printf('%06d', booking.receipt_no) AS order_id,
       event_code,
       CASE WHEN event_code IS NOT NULL THEN 'ENVIADA' WHEN early THEN 'PTE_EMIS' ELSE 'ENV_ORDER' END AS state,
       released_by, booking.data_date, booking.policy_year_date, booking.period_no, risk_amount
FROM outcomes
