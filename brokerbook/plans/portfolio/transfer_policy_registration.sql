-- The transferred credit policies that are not registered yet.
WITH candidates AS (
    SELECT * REPLACE (repeat('0', 3 - length(modality)) || modality AS modality,
                      repeat('0', 8 - length(policy_no)) || policy_no AS policy_no)
    FROM policy_feed
    WHERE contains(batch, 'MVCAR') AND modality IS NOT NULL AND policy_no IS NOT NULL
      AND trim(transfer_date, ' ') <> '' AND origin_status IN ('FINALIZADO', 'CONFIRMADO')
)
SELECT policy_no, modality,
       CASE country_code WHEN '116' THEN 'Spain' WHEN '151' THEN 'Portugal' ELSE '' END AS business_unit,
       batch AS source_batch, DATE '2022-01-01' AS valid_from, DATE '2200-01-01' AS valid_to
FROM candidates t
WHERE NOT EXISTS (SELECT 1 FROM classifiers c
                  WHERE c.category = 'TRANSFER' AND c.modality = t.modality AND c.code = t.policy_no)
QUALIFY row_number() OVER (PARTITION BY policy_no ORDER BY batch DESC, row_id DESC) = 1
