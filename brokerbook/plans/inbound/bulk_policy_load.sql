-- Every bulk line's outcome, with typed values where it enters the history.
WITH checked AS (
    SELECT row_id, batch, loaded_at, string_split(raw_line, ';') AS f, CASE
        WHEN len(f) IS DISTINCT FROM 13 THEN 'Formato incorrecto'
        WHEN regexp_matches(';' || raw_line || ';', '; *;') THEN 'Algun campo clave es nulo'
        WHEN regexp_matches(f[6] || f[7] || f[9], '[^0-9/-]') THEN 'Alguna fecha con formato incorrecto'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'Valor no convertible'
        WHEN NOT regexp_full_match(f[10], '-?[0-9]{1,12}(\.[0-9]+)?') THEN 'Valor no convertible'
    END AS reason
    FROM inbound_lines
    WHERE starts_with(batch, 'BULK')
),
judged AS (
    SELECT *, reason IS NULL AND loaded_at = min(loaded_at) FILTER (reason IS NULL) OVER (PARTITION BY batch) AS enters
    FROM checked
)
SELECT row_id, batch, loaded_at, if(enters, 'PENDIENTE', coalesce(reason, 'YA_CARGADO')) AS outcome,
       CASE WHEN enters THEN f[1]::BIGINT END AS policy_no,
       CASE WHEN enters THEN f[10]::DECIMAL(15,2) END AS net_premium,
       CASE WHEN enters THEN f[2] END AS client_name, CASE WHEN enters THEN f[6] END AS expiry_date
FROM judged
