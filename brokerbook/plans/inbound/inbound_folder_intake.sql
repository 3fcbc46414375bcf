-- What each delivered file has left in its feed's table.
-- Uses: feed_run_ledger receipt_history credit_movement_history surety_movement_history
-- Uses: service_commission_history bulk_policy_load policyholder_merge
WITH kept AS (
    SELECT 'receipts' AS feed, batch FROM receipt_history
    UNION ALL SELECT 'credit', batch FROM credit_movement_history
    UNION ALL SELECT 'surety', batch FROM surety_movement_history
    UNION ALL SELECT 'service', batch FROM service_commission_history
    UNION ALL SELECT 'bulk', batch FROM bulk_policy_load WHERE outcome = 'PENDIENTE'
    UNION ALL SELECT 'holders', batch FROM policyholder_merge
)
SELECT source_table, batch, feed, max(revision) AS deliveries, sum(line_count)::BIGINT AS line_count,
       (SELECT count(*) FROM kept k WHERE k.feed = l.feed AND k.batch = l.batch) AS stored_rows
FROM feed_run_ledger l
GROUP BY source_table, batch, feed
