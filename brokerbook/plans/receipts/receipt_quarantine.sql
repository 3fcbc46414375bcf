-- The rejected receipt lines, each with its first reason. Every field is judged as a row of its own.
WITH fields AS (
    UNPIVOT (SELECT row_id, batch, coalesce(COLUMNS(* EXCLUDE (row_id, batch)), '') FROM receipt_feed)
    ON COLUMNS(* EXCLUDE (row_id, batch)) INTO NAME field VALUE raw
),
kinds AS (
    SELECT *, ends_with(field, '_date') AS is_date, ends_with(field, '_amount') OR field = 'fx_rate' AS is_decimal,
           ends_with(field, '_no') OR field IN ('movement_type', 'receipt_type', 'status_code', 'currency_code',
               'country_code', 'payment_form', 'bond_code', 'risk_code', 'levy_code') AS is_whole,
           if(is_decimal, replace(ltrim(raw, ' '), ',', '.'), raw) AS content
    FROM fields
),
checks AS (
    SELECT row_id, batch, CASE
        WHEN trim(raw, ' ') = '' AND field IN ('data_date', 'operation_code', 'receipt_no', 'movement_type',
            'movement_date', 'receipt_type', 'collected_amount', 'status_code', 'currency_code', 'period_no',
            'risk_code', 'risk_amount') THEN 1
        WHEN content = '' THEN NULL
        WHEN is_date AND regexp_matches(content, '[^0-9]') THEN 2
        WHEN (is_decimal OR is_whole) AND regexp_matches(content, '[^0-9.-]') THEN 3
        WHEN (field = 'fx_rate' OR is_whole AND field <> 'real_receipt_no') AND contains(content, '-') THEN 3
        WHEN is_date AND (length(content) <> 8 OR content < '0001' OR try_strptime(content, '%Y%m%d') IS NULL) THEN 4
        WHEN is_whole AND NOT regexp_full_match(content, '-?[0-9]{1,30}') THEN 4
        WHEN is_whole AND field <> 'bond_code' AND NOT regexp_full_match(content, '-?[0-9]{1,9}') THEN 4
        WHEN is_decimal AND NOT regexp_full_match(content, '-?[0-9]{1,14}(\.[0-9]+)?') THEN 4
        WHEN field = 'fx_rate' AND NOT regexp_full_match(content, '[0-9]{1,5}(\.[0-9]+)?') THEN 4
    END AS failed
    FROM kinds
)
SELECT row_id, batch,
       ['Algun campo clave es nulo', 'Alguna fecha con formato incorrecto', 'Algun campo numerico no valido',
        'Valor no convertible'][min(failed)] AS reason
FROM checks
WHERE failed IS NOT NULL
GROUP BY row_id, batch
