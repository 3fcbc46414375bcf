-- One order per file and receipt, with its product, currency and stored states.
-- Uses: receipt_history live_classifiers live_codes order_states
WITH latest AS (
    SELECT batch, operation_code, bond_code, receipt_no, operation_code[1:11] || printf('%06d', receipt_no) AS order_id,
           max(status_code) AS status_code, max(total_amount) AS total_amount,
           max(collected_amount) AS collected_amount, max(currency_code) AS currency_code,
           max(country_code) AS country_code, max(guarantee_code) AS guarantee_code
    FROM receipt_history
    GROUP BY batch, operation_code, bond_code, receipt_no, movement_no
    QUALIFY row_number() OVER (PARTITION BY batch, operation_code, bond_code, receipt_no
                               ORDER BY movement_no DESC NULLS LAST) = 1
),
placed AS (
    SELECT o.*, if(n.code IS NULL, 'Spain', n.business_unit) AS business_unit
    FROM latest o LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = o.country_code::VARCHAR
)
SELECT o.batch, o.operation_code, o.bond_code, o.receipt_no, o.order_id, o.operation_code[4:11] AS policy_no,
       coalesce(p.code, o.operation_code[1:3]) AS product_id, o.business_unit, o.status_code, o.total_amount,
       o.collected_amount, if(c.code IS NULL, '', c.iso) AS currency, s.issued_state, s.collected_state
FROM placed o
LEFT JOIN live_codes c ON c.category = 'CURRENCY' AND c.code = o.currency_code::VARCHAR
LEFT JOIN order_states s ON s.order_id = o.order_id
LEFT JOIN live_classifiers p
    ON p.category = 'PRODUCT' AND p.modality = o.operation_code[1:3] AND p.business_unit = o.business_unit
   AND p.submodality IS NOT DISTINCT FROM nullif(nullif(o.guarantee_code, ''), '0')
   AND (p.policy_regex IS NULL OR regexp_matches(o.operation_code[4:11], p.policy_regex))
QUALIFY row_number() OVER (PARTITION BY o.batch, o.operation_code, o.bond_code, o.receipt_no
                           ORDER BY p.classifier_id) = 1
