-- Every action taken for each pending request.
-- Uses: reprocess_reversals reprocess_rebookings reprocess_restatements orphan_assignment replay_movements
-- Uses: risk_classification
WITH bookings AS (
    SELECT 'REVERSAL' AS action, * FROM reprocess_reversals
    UNION ALL SELECT 'REBOOKING', * FROM reprocess_rebookings
    UNION ALL SELECT 'RESTATEMENT', * FROM reprocess_restatements
    UNION ALL SELECT 'ASSIGNMENT', * FROM orphan_assignment
)
SELECT r.request_id, coalesce(b.action, if(p.request_id IS NULL, 'UNMATCHED', 'REPLAY')) AS action,
       b.* EXCLUDE (request_id, action), k.guarantee_code, k.risk_account
FROM reprocess_requests r
LEFT JOIN bookings b ON b.request_id = r.request_id
LEFT JOIN replay_movements p ON p.request_id = r.request_id
LEFT JOIN risk_classification k ON k.txn_id = if(b.action IS NULL, NULL, r.txn_id)
WHERE r.status = 'PENDIENTE'
