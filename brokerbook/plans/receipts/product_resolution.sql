-- The product, business unit and default rates of every raw receipt line.
-- Uses: live_classifiers live_codes
WITH lines AS (
    SELECT r.row_id, nullif(r.operation_code[1:3], '') AS modality, r.operation_code[4:11] AS policy,
           nullif(nullif(r.guarantee_code, ''), '0') AS submodality,
           CASE WHEN r.operation_code <> '' THEN if(n.code IS NULL, 'Spain', n.business_unit) END AS business_unit
    FROM receipt_feed r LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = r.country_code
)
SELECT l.row_id, coalesce(p.code, l.modality) AS product_id, if(p.code IS NULL, l.modality, p.label) AS product_name,
       if(p.code IS NULL AND l.modality IS NOT NULL, 'CREDITO', p.business_line) AS business_line, l.business_unit,
       CASE WHEN NOT p.has_plan THEN p.issue_rate END AS issue_rate,
       CASE WHEN NOT p.has_plan THEN p.renewal_rate END AS renewal_rate
FROM lines l
LEFT JOIN live_classifiers p
    ON p.category = 'PRODUCT' AND p.modality = l.modality AND p.business_unit = l.business_unit
   AND p.submodality IS NOT DISTINCT FROM l.submodality
   AND (p.policy_regex IS NULL OR regexp_matches(l.policy, p.policy_regex))
QUALIFY row_number() OVER (PARTITION BY l.row_id ORDER BY p.classifier_id) = 1
