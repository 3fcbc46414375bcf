-- The typed surety movements, with broker keys and holder names cleaned.
-- Uses: policy_movements
WITH split AS (
    SELECT *, coalesce(nullif(strpos(broker, '-'), 0), strpos(broker, '_')) AS cut,
           CASE WHEN cut > 0 THEN left(broker, cut - 1) WHEN length(broker) > 4 THEN '' ELSE broker END AS code,
           if(cut > 0, substr(broker, cut + 1), '') AS sub
    FROM policy_movements
    WHERE NOT is_credit
)
SELECT row_id, batch, modality, policy_no, product_id,
       TRY_CAST(regexp_extract(bond_no, '^[0-9]{1,30}$') AS HUGEINT)::VARCHAR AS bond_no,
       TRY_CAST(regexp_extract(host_bond_no, '^[0-9]{1,18}$') AS BIGINT)::VARCHAR AS host_bond_no,
       movement_type_number AS movement_type,
       repeat('0', 4 - length(code)) || code || '-' || repeat('0', 4 - length(sub)) || sub AS position_name,
       effect_day AS effect_date, coalesce(expiry_day, DATE '2200-01-01') AS expiry_date,
       country_code_number AS country_code, premium_number AS premium, holder_tax_id,
       rtrim(replace(replace(holder_name, chr(9), ' '), '"', ''), ' ') AS holder_name, state
FROM split
