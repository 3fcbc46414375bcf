-- The pending requests for a new broker or rate, each with its transaction and the share that it corrects.
-- Uses: first_assignments
SELECT r.*, t.* EXCLUDE (txn_id), coalesce(nullif(a.broker_share, 0), 1)::DECIMAL(7,4) AS broker_share,
       ends_with(r.kind, '-CRED') AS credited, t.compensation_date < DATE '2024-12-01' AS closed
FROM reprocess_requests r
JOIN premium_txns t ON t.txn_id = r.txn_id
JOIN first_assignments a ON a.txn_id = r.txn_id AND a.position_name = r.position_name
WHERE r.status = 'PENDIENTE' AND (ends_with(r.kind, '-CRED') OR ends_with(r.kind, '-TXN'))
