-- The vendor records that no later form replaces.
-- Uses: vendor_master
WITH queued AS (
    SELECT m.*, v.change_kind, dense_rank() OVER (ORDER BY v.changed_at, case_id) AS turn
    FROM vendor_master m JOIN (SELECT DISTINCT case_id, changed_at, change_kind FROM vendor_changes) v USING (case_id)
)
SELECT case_id, setting_id, change_kind, host_code, entity, tax_id, vendor_name, account_group, pay_terms, iban,
       'PTE_ENVIO' AS state
FROM queued q
WHERE NOT EXISTS (SELECT 1 FROM queued l WHERE l.turn > q.turn AND l.change_kind = 'ALTA' AND l.tax_id = q.tax_id)
  AND NOT EXISTS (SELECT 1 FROM queued l WHERE l.turn > q.turn AND l.change_kind = 'MODIFICACION'
                                           AND l.host_code = q.host_code AND l.entity = q.entity)
