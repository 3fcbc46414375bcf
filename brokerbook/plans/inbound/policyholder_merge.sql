-- Each policy as its last write left it.
-- Uses: policyholder_writes
SELECT policy_no, nullif(f[1], '') AS crm_id, nullif(f[2], '') AS external_id, nullif(f[4], '') AS modality,
       nullif(f[5], '') AS holder_name, nullif(f[6], '') AS effect_date, nullif(f[7], '') AS contract_end_date,
       nullif(f[8], '') AS phase, nullif(f[9], '') AS policy_state, nullif(f[10], '') AS owner_name,
       nullif(f[11], '') AS broker_account, nullif(f[12], '') AS account_manager, batch, loaded_at, overwrites
FROM policyholder_writes
QUALIFY overwrites = max(overwrites) OVER (PARTITION BY policy_no)
