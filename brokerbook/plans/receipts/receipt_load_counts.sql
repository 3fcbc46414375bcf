-- The lines that each file's load rejects, drops and writes.
-- Uses: receipt_file_reconciliation
SELECT batch, line_count, rejected, repeated, already_seen, direct_events + released + parked + order_only AS written
FROM receipt_file_reconciliation
