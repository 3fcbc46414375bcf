-- Every transaction's currency, country and ledger entity.
-- Uses: live_classifiers live_codes
WITH by_iso AS (
    SELECT * FROM live_classifiers WHERE category = 'CURRENCY'
    QUALIFY row_number() OVER (PARTITION BY iso ORDER BY classifier_id) = 1
),
companies AS (
    SELECT * FROM live_classifiers WHERE category = 'COMPANY'
    QUALIFY row_number() OVER (PARTITION BY company_code, country_code ORDER BY classifier_id) = 1
)
SELECT t.txn_id,
       CASE WHEN t.currency_code <> '' THEN t.currency_code
            WHEN t.currency <> '' THEN coalesce(i.code, '') END AS currency_code,
       CASE WHEN t.currency_code <> '' THEN if(c.code IS NULL, '', c.label)
            WHEN t.currency <> '' THEN if(i.code IS NULL, '', i.label) END AS currency_name,
       CASE WHEN t.currency_code <> '' THEN if(c.code IS NULL, '', c.iso)
            WHEN t.currency <> '' THEN t.currency END AS currency_iso,
       n.iso AS country_iso, n.label AS country_name, e.code AS entity
FROM premium_txns t
LEFT JOIN live_codes c ON c.category = 'CURRENCY' AND c.code = t.currency_code
LEFT JOIN by_iso i ON i.iso = t.currency
LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = nullif(t.country_code, '')
LEFT JOIN companies e ON e.company_code = nullif(t.company_code, '') AND e.country_code = nullif(t.country_code, '')
