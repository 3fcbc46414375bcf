-- How many of each delivery's lines its load rejects, writes and ignores.
-- Uses: feed_run_ledger receipt_quarantine receipt_history credit_movement_history surety_movement_history
-- Uses: bulk_policy_load policyholder_merge_counts
WITH revisions AS (
    SELECT batch, loaded_at, row_number() OVER (PARTITION BY batch ORDER BY loaded_at) AS revision
    FROM inbound_lines GROUP BY batch, loaded_at
), outcomes AS (
    SELECT 'receipts' AS feed, batch, 1 AS revision, 1 AS bad, 0 AS stored FROM receipt_quarantine
    UNION ALL SELECT 'receipts', batch, 1, 0, 1 FROM receipt_history
    UNION ALL SELECT 'credit', batch, 1, 0, 1 FROM credit_movement_history
    UNION ALL SELECT 'surety', batch, 1, 0, 1 FROM surety_movement_history
    UNION ALL SELECT feed, batch, revision, 0, line_count FROM feed_run_ledger WHERE feed = 'service'
    UNION ALL SELECT 'bulk', batch, revision, (outcome NOT IN ('PENDIENTE', 'YA_CARGADO'))::INT,
                     (outcome = 'PENDIENTE')::INT
              FROM bulk_policy_load JOIN revisions USING (batch, loaded_at)
    UNION ALL SELECT 'holders', batch, revision, skipped, inserted + changed
              FROM policyholder_merge_counts JOIN revisions USING (batch, loaded_at)
)
SELECT source_table, batch, revision, feed, line_count, coalesce(sum(bad), 0)::BIGINT AS rejected,
       coalesce(sum(stored), 0)::BIGINT AS written, line_count - rejected - written AS ignored
FROM feed_run_ledger LEFT JOIN outcomes USING (feed, batch, revision)
GROUP BY source_table, batch, revision, feed, line_count
