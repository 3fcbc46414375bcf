-- The distinct credit and surety lines, with their shared fields typed and their product and state.
-- Uses: live_classifiers live_codes
WITH lines AS (
    SELECT * EXCLUDE (row_id), min(row_id) AS row_id FROM policy_feed
    WHERE contains(batch, 'MVCAR') OR contains(batch, 'MVFID')
    GROUP BY ALL
),
converted AS (
    SELECT *, contains(batch, 'MVCAR') AS is_credit,
           TRY_CAST(regexp_extract(COLUMNS('^(modality|policy_no|policy_year|movement_type|country_code)$'),
                                   '^[0-9]{1,9}$') AS INT) AS "\1_number",
           try_strptime(regexp_replace(regexp_extract(COLUMNS('^(issue|effect|expiry|start|end)_date$'), '^[0-9]{8}$'),
                                       '^0000.*', ''), '%Y%m%d')::DATE AS "\1_day",
           TRY_CAST(replace(regexp_extract(COLUMNS('^(broker_share|premium)$'), '^-?[0-9]{1,14}(,[0-9]+)?$'), ',', '.')
                    AS DECIMAL(18,3)) AS "\1_number"
    FROM lines
),
placed AS (
    SELECT l.* REPLACE (printf('%03d', modality_number) AS modality, printf('%08d', policy_no_number) AS policy_no,
                        CASE WHEN NOT is_credit THEN nullif(nullif(l.submodality, ''), '0') END AS submodality),
           if(n.code IS NULL, 'Spain', n.business_unit) AS business_unit,
           if(country_code_number BETWEEN 1 AND 52 OR n.code IS NOT NULL, 'PENDIENTE', 'ERROR_PAIS') AS state
    FROM converted l
    LEFT JOIN live_codes n
        ON n.category = 'COUNTRY'
       AND n.code = if(country_code_number BETWEEN 1 AND 52, 116, country_code_number)::VARCHAR
)
SELECT l.*, coalesce(p.code, l.modality) AS product_id
FROM placed l
LEFT JOIN live_classifiers p
    ON p.category = 'PRODUCT' AND p.modality = l.modality AND p.business_unit = l.business_unit
   AND p.submodality IS NOT DISTINCT FROM l.submodality
   AND (p.policy_regex IS NULL OR regexp_matches(l.policy_no, p.policy_regex))
QUALIFY row_number() OVER (PARTITION BY l.row_id ORDER BY p.classifier_id) = 1
