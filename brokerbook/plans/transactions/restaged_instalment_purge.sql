-- The unsent transactions, and whether a due instalment supersedes each.
-- Uses: instalment_staging
SELECT txn_id, order_id, line_no, subline,
       EXISTS (SELECT 1 FROM instalment_staging i
               WHERE i.order_id = t.order_id AND i.line_no = t.line_no AND i.subline = t.subline) AS removed
FROM premium_txns t
WHERE stage_status = 'PENDIENTE'
