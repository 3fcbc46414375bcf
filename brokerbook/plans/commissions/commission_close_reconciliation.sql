-- How far every credit got in the return, in the ledger and towards an invoice.
-- Uses: premium_commissions commission_return_file ledger_postings payment_lines payment_receipts invoice_run
WITH eligible AS (
    SELECT credit_id FROM premium_commissions c JOIN premium_txns t USING (txn_id)
    WHERE c.amount <> 0 AND t.skip_ledger IS NOT TRUE
      AND t.movement_type IN ('12', '13', '15', '21', '55', '60', '61', '62', '70')
), exported AS (
    SELECT credit_id FROM ledger_postings WHERE COLUMNS(*) IS NOT NULL
)
SELECT c.credit_id, c.period_code, c.currency, coalesce(c.signed_amount, c.amount) AS commission,
       CASE WHEN f.credit_id IS NULL THEN 'EXCLUDED' WHEN f.record IS NULL THEN 'TOO_WIDE' ELSE 'WRITTEN' END
           AS return_status,
       CASE WHEN c.credit_id IN (FROM exported) THEN 'EXPORTED'
            WHEN c.credit_id IN (SELECT credit_id FROM ledger_postings) THEN 'SET_ASIDE'
            WHEN c.credit_id IN (FROM eligible) THEN 'EARLIER_RUN' ELSE 'EXCLUDED' END AS ledger_status,
       CASE WHEN l.payment_id IS NULL THEN 'NO_LINE' WHEN r.state = 'INFO' THEN 'INFO'
            WHEN i.payment_id IS NOT NULL THEN 'INVOICED' ELSE 'SELF_BILLED' END AS invoice_status,
       l.payment_id, i.invoice_ref
FROM commission_credits c
LEFT JOIN (FROM commission_return_file WHERE NOT is_contra) f ON f.credit_id = c.credit_id
LEFT JOIN payment_lines l ON l.credit_id = c.credit_id
LEFT JOIN payment_receipts r ON r.payment_id = l.payment_id
LEFT JOIN invoice_run i ON i.payment_id = l.payment_id
