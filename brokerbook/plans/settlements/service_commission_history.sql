-- The typed lines of each service file's latest delivery.
-- Uses: named_brokers
WITH latest AS (
    SELECT row_id, batch, raw_line AS r, length(raw_line) AS n FROM inbound_lines
    WHERE contains(batch, 'COMRM')
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY batch)
),
cut AS (
    SELECT row_id, batch, if(n >= 6, r[1:6], NULL) AS closing_month, if(n >= 7, r[7:7], NULL) AS company_code,
           TRY_CAST(regexp_extract(r[8:10], '[0-9]{3}') AS INT) AS country_code,
           if(n >= 21, r[11:21], NULL) AS operation_code,
           try_strptime(if(r[22:25] <> '0000', regexp_extract(r[22:29], '[0-9]{8}'), NULL), '%Y%m%d')::DATE
               AS policy_year_date,
           if(n >= 31, r[30:31], NULL) AS guarantee_code, if(n >= 32, r[32:32], NULL) AS risk_account,
           if(n >= 33, r[33:33], NULL) AS channel, if(n >= 76, r[34:37] || '-' || r[73:76], NULL) AS position_name,
           if(n >= 40, r[38:40], NULL) AS broker_type, if(n >= 43, r[41:43], NULL) AS commission_type,
           if(n >= 46, r[44:46], NULL) AS invoice_type, if(n >= 54, r[47:54], NULL) AS invoice_no,
           if(n >= 57, r[55:57], NULL) AS currency_code,
           try_strptime(if(r[58:61] <> '0000', regexp_extract(r[58:65], '[0-9]{8}'), NULL), '%Y%m%d')::DATE
               AS movement_date,
           TRY_CAST(regexp_extract(r[66:69], '[0-9]{4}') AS INT) AS movement_no,
           TRY_CAST(regexp_extract(r[70:72], '[0-9]{3}') AS INT) AS movement_type,
           [CASE WHEN regexp_full_match(a, '[0-9]{17}[0p]')
                 THEN (a[1:17]::DECIMAL(38,0) * if(a[18] = 'p', -0.01, 0.01))::DECIMAL(18,3) END
            FOR a IN [r[77:94], r[95:112], r[113:130], r[131:148]]] AS amounts
    FROM latest
)
SELECT c.* EXCLUDE (amounts) REPLACE (
           CASE WHEN c.country_code IS NOT NULL AND b.country_code IN ('116', '151') THEN b.country_code::INT
                ELSE c.country_code END AS country_code),
       amounts[1] AS issued_premium, amounts[2] AS issued_commission, amounts[3] AS collected_premium,
       amounts[4] AS collected_commission,
       if(commission_type IN ('014', '015') AND movement_type IN (2, 3), 'ENVIADA', 'NO_APLICA') AS state
FROM cut c LEFT JOIN named_brokers b ON b.position_name = c.position_name
