-- Each vendor's IBAN split into bank key and account, with the bank's name.
-- Uses: live_codes
WITH cases AS (
    SELECT DISTINCT case_id, bic, regexp_replace(iban, '[[:space:]]', '', 'g') AS compact FROM vendor_changes
)
SELECT case_id, if(compact <> '', 'S', 'N') AS has_payments, nullif(compact[1:34], '') AS iban,
       nullif(compact[5:12], '') AS bank_key,
       nullif(if(compact[1:2] = 'PT', compact[13:23], compact[15:]), '') AS account_no,
       nullif(coalesce(b.label[1:60], 'NO_ENCONTRADO'), '') AS bank_name,
       CASE WHEN compact <> '' THEN nullif(trim(bic, ' ')[1:11], '') END AS bic
FROM cases LEFT JOIN live_codes b ON b.category = 'BANK' AND b.code = compact[5:12] AND compact[1:2] IN ('ES', 'PT')
