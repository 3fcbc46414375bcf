-- The typed credit movements, with the broker's term repaired.
-- Uses: policy_movements
SELECT row_id, batch, modality, policy_no, product_id, policy_year_number AS policy_year,
       movement_type_number AS movement_type,
       repeat('0', 4 - length(broker)) || broker || '-'
           || coalesce(repeat('0', 4 - length(subkey)) || subkey, '0000') AS position_name,
       broker_share_number AS broker_share, coalesce(effect_day, issue_day) AS effect_date,
       coalesce(expiry_day, DATE '2200-01-01') AS expiry_date,
       CASE WHEN m.start_date IS NULL AND end_day IS NOT NULL THEN end_day
            WHEN m.end_date IS NULL AND start_day > expiry_day THEN expiry_day
            ELSE coalesce(start_day, effect_day, issue_day) END AS start_date,
       coalesce(end_day, expiry_day) AS end_date, country_code_number AS country_code, premium_number AS premium,
       holder_tax_id, state
FROM policy_movements m
WHERE is_credit
