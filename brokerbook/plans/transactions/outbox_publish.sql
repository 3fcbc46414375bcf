-- Every transaction's status and published rows once the pending ones are sent.
SELECT txn_id,
       if(t.stage_status = 'PENDIENTE', 'ENVIADA', t.stage_status) AS stage_status,
       if(t.stage_status = 'PENDIENTE', 1, 0)::BIGINT AS staged_txns,
       if(t.stage_status = 'PENDIENTE', coalesce(len(assignments), 0), 0)::BIGINT AS staged_assignments
FROM premium_txns t
