-- The special rates that each pending movement would inherit from the stored portfolio.
-- Uses: credit_movement_history surety_movement_history
SELECT m.row_id, p.policy_no IS NOT NULL AS has_donor, nullif(p.special_issue_rate, 0) AS special_issue_rate,
       nullif(p.special_renewal_rate, 0) AS special_renewal_rate
FROM (SELECT * FROM credit_movement_history UNION ALL BY NAME SELECT * FROM surety_movement_history) m
LEFT JOIN portfolio p ON p.policy_no = m.policy_no AND p.product_id = m.product_id AND p.position_name = m.position_name
WHERE m.state = 'PENDIENTE'
QUALIFY row_number() OVER (PARTITION BY m.row_id ORDER BY p.expiry_date DESC NULLS LAST,
                           p.special_issue_rate DESC NULLS LAST, p.special_renewal_rate DESC NULLS LAST) = 1
