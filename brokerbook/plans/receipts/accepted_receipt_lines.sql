-- The typed lines that pass validation, with whether each repeats one of its file or of an earlier file.
-- Uses: receipt_quarantine
WITH typed AS (
    SELECT * REPLACE (
        try_strptime(data_date, '%Y%m%d')::DATE AS data_date,
        try_strptime(movement_date, '%Y%m%d')::DATE AS movement_date,
        try_strptime(policy_year_date, '%Y%m%d')::DATE AS policy_year_date,
        try_strptime(status_date, '%Y%m%d')::DATE AS status_date,
        try_strptime(payment_date, '%Y%m%d')::DATE AS payment_date,
        try_strptime(collection_date, '%Y%m%d')::DATE AS collection_date,
        try_strptime(issue_date, '%Y%m%d')::DATE AS issue_date,
        TRY_CAST(receipt_no AS INT) AS receipt_no, TRY_CAST(movement_type AS INT) AS movement_type,
        TRY_CAST(movement_no AS INT) AS movement_no, TRY_CAST(receipt_type AS INT) AS receipt_type,
        TRY_CAST(status_code AS INT) AS status_code, TRY_CAST(currency_code AS INT) AS currency_code,
        TRY_CAST(country_code AS INT) AS country_code, TRY_CAST(period_no AS INT) AS period_no,
        TRY_CAST(payment_form AS INT) AS payment_form, TRY_CAST(risk_code AS INT) AS risk_code,
        TRY_CAST(levy_code AS INT) AS levy_code, TRY_CAST(real_receipt_no AS INT) AS real_receipt_no,
        TRY_CAST(bond_code AS DECIMAL(30,0)) AS bond_code,
        TRY_CAST(replace(total_amount, ',', '.') AS DECIMAL(18,3)) AS total_amount,
        TRY_CAST(replace(collected_amount, ',', '.') AS DECIMAL(18,3)) AS collected_amount,
        TRY_CAST(replace(risk_amount, ',', '.') AS DECIMAL(18,3)) AS risk_amount,
        TRY_CAST(replace(fx_rate, ',', '.') AS DECIMAL(13,7)) AS fx_rate)
    FROM receipt_feed ANTI JOIN receipt_quarantine USING (row_id)
),
firsts AS (SELECT * EXCLUDE (row_id), min(row_id) AS first_id FROM typed GROUP BY ALL)
SELECT *, row_id NOT IN (SELECT first_id FROM firsts) AS is_repeat,
       EXISTS (SELECT 1 FROM typed e
               WHERE e.batch < t.batch AND e.operation_code = t.operation_code AND e.bond_code = t.bond_code
                 AND e.receipt_no = t.receipt_no AND e.movement_no = t.movement_no AND e.levy_code = t.levy_code
                 AND e.risk_code = t.risk_code AND e.movement_type = t.movement_type) AS is_seen
FROM typed t
