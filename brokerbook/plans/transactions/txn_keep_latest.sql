-- The last staged copy of every transaction.
WITH keyed AS (
    SELECT *, batch IS NULL OR order_id IS NULL OR line_no IS NULL OR subline IS NULL OR event_type IS NULL AS alone
    FROM premium_txns
)
SELECT txn_id, batch, order_id, line_no, subline, event_type, amount,
       CASE WHEN alone THEN 0 ELSE count(*) OVER same - 1 END AS dropped_copies
FROM keyed
WINDOW same AS (PARTITION BY batch, order_id, line_no, subline, event_type)
QUALIFY alone OR txn_id = max(txn_id) OVER same
