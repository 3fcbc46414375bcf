-- Every commission's applied rate against its special rate, plan or product default.
-- Uses: commission_facts first_assignments broker_plans live_codes
WITH rates AS (
    SELECT c.credit_id, c.rate AS applied_rate, a.special_rate,
           if(f.commission_type = 1, p.issue_rate, p.renewal_rate) AS plan_rate,
           if(f.commission_type = 1, d.issue_rate, d.renewal_rate) AS product_rate
    FROM commission_facts f
    JOIN commission_credits c USING (credit_id)
    JOIN premium_txns t ON t.txn_id = c.txn_id
    LEFT JOIN brokers b ON b.position_id = c.position_id
    LEFT JOIN first_assignments a ON a.txn_id = t.txn_id AND a.position_name = b.position_name
    LEFT JOIN live_codes d ON d.category = 'PRODUCT' AND d.code = t.product_id AND NOT d.has_plan
    LEFT JOIN broker_plans p ON p.position_id = c.position_id AND p.product_id = t.product_id
                            AND p.start_date < t.compensation_date AND t.compensation_date < p.end_date
    WHERE f.commission_type IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY c.credit_id ORDER BY p.start_date DESC, p.place) = 1
)
SELECT credit_id, applied_rate, coalesce(special_rate, plan_rate, product_rate) AS expected_rate,
       CASE WHEN special_rate IS NOT NULL THEN 'SPECIAL' WHEN plan_rate IS NOT NULL THEN 'PLAN'
            WHEN product_rate IS NOT NULL THEN 'PRODUCT' ELSE 'NONE' END AS rate_source,
       CASE sign(applied_rate - expected_rate) WHEN 0 THEN 'OK' WHEN 1 THEN 'OVER' WHEN -1 THEN 'UNDER'
            ELSE 'UNKNOWN' END AS verdict
FROM rates
