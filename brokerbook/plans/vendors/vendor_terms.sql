-- Each vendor's account group and payment method for every entity that pays them.
-- Uses: live_classifiers live_codes
WITH pairs AS (
    SELECT v.*, s.classifier_id AS setting_id, s.code AS entity, n.in_eu,
           s.code IN ('CE01', 'CE14') AND n.label = 'España' AS in_spain,
           s.code = 'CE03' AND n.label = 'Portugal' AS in_portugal, s.code NOT IN ('CE01', 'CE03', 'CE14') AS overseas
    FROM (SELECT DISTINCT * FROM vendor_changes) v
    JOIN live_classifiers s ON s.category = 'FINANCE' AND s.channel = v.channel
                           AND s.business_unit = if(v.change_kind = 'SUBCLAVE', 'Spain', v.business_unit)
    LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = v.country_code
)
SELECT case_id, setting_id, entity,
       CASE WHEN overseas THEN 'PLAT' WHEN in_spain OR in_portugal THEN 'PNAC' WHEN in_eu THEN 'PRUE' ELSE 'PEXT' END
           AS account_group,
       CASE WHEN in_spain AND payment_form = '1' THEN 'E'
            WHEN in_spain AND payment_form = '2' THEN
                CASE WHEN NOT in_eu THEN 'O' WHEN self_billing THEN 'X' ELSE 'W' END
            WHEN in_portugal THEN 'V'
            WHEN overseas THEN CASE payment_form WHEN '1' THEN 'C' WHEN '2' THEN 'T' WHEN '3' THEN 'P' ELSE '' END
            ELSE '' END AS pay_method,
       if(pay_method = '', '', '000' || pay_method) AS pay_terms
FROM pairs
