-- Each event's brokers and their part of its premium.
-- Uses: receipt_file_load receipt_history
WITH held AS (
    SELECT e.row_id, p.position_name, e.event_code, e.risk_amount, p.active,
           CASE WHEN p.position_name IS NOT NULL THEN p.share_pct END AS share_pct
    FROM receipt_file_load e
    JOIN receipt_history h USING (row_id)
    LEFT JOIN portfolio p
        ON p.active = 1 AND p.policy_no = h.operation_code[4:11]
       AND coalesce(p.host_bond_no, '0') = coalesce(h.bond_code::VARCHAR, '0')
       AND coalesce(e.policy_year_date, h.movement_date) BETWEEN p.start_date AND p.end_date
    WHERE e.event_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.row_id, p.position_name
                               ORDER BY p.start_date DESC, p.share_pct DESC NULLS LAST) = 1
        AND (p.position_name IS NOT NULL OR count(p.position_name) OVER (PARTITION BY e.row_id) = 0)
)
SELECT row_id, position_name, event_code,
       CASE WHEN position_name IS NOT NULL THEN 'ASSIGNED' WHEN active = 1 THEN 'SIN MEDIADOR' ELSE 'NO_CARTERA' END
           AS outcome,
       share_pct, round(risk_amount::DECIMAL(38,3) * share_pct * 0.01, 2)::DECIMAL(34,2) AS broker_premium
FROM held
