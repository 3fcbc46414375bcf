-- The cleaned vendor record of every form and finance setting.
-- Uses: vendor_terms vendor_bank_details live_codes
SELECT case_id, setting_id, s.prefix || v.host_id AS host_code, t.entity, s.label AS ledger_account, t.account_group,
       t.pay_terms, nullif(trim(concat(first_name, ' ', surname), ' ')[1:40], '') AS vendor_name,
       nullif(trim(street, ' ')[1:60], '') AS street, nullif(trim(postcode, ' ')[1:10], '') AS postcode,
       nullif(trim(town, ' ')[1:40], '') AS town, n.iso AS country_iso,
       CASE WHEN n.iso = 'ES' THEN repeat('0', 2 - length(province)) || province END AS region,
       if(n.label = 'Portugal', 'P', 'S') AS language_code, nullif(trim(phone, ' ')[1:30], '') AS phone,
       nullif(trim(email, ' ')[1:241], '') AS email,
       if(upper(v.business_unit) = 'CHILE' AND length(tax) >= 2 AND tax[-2] <> '-', tax[:-2] || '-' || tax[-1], tax)
           AS tax_id,
       CASE WHEN person_type = 'PF' THEN 'X' END AS natural_person, b.iban,
       trunc(withholding::DECIMAL(9,4) * 100)::INT AS withholding_pct
FROM vendor_terms t
JOIN (SELECT DISTINCT *, nullif(trim(tax_id, ' ')[1:16], '') AS tax FROM vendor_changes) v USING (case_id)
JOIN vendor_bank_details b USING (case_id)
JOIN classifiers s ON s.classifier_id = t.setting_id
LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = v.country_code
