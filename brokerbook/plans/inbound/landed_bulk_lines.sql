-- The usable lines of each bulk file's latest delivery, without the user who landed them.
WITH latest AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(raw_line, ';')] AS f
    FROM inbound_lines
    WHERE starts_with(batch, 'BULK')
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY batch)
)
SELECT row_id, f[1] AS policy_no, f[2] AS client_name, f[3] AS policy_state, f[4] AS company, f[5] AS effect_date,
       f[6] AS expiry_date, f[7] AS created_date, f[8] AS policy_kind, f[9] AS contract_date, f[10] AS net_premium,
       f[11] AS policy_risk, f[12] AS collaborator, f[13] AS collaborator_client, batch, loaded_at
FROM latest
WHERE len(f) = 13
