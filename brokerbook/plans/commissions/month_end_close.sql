-- The control totals of every period's return, ledger export and invoices.
-- Uses: return_contra_rows ledger_export invoice_run
WITH entries AS (
    SELECT c.period_code, c.currency, 'return' AS kind, NULL AS amount
    FROM return_contra_rows JOIN commission_credits c USING (credit_id)
    UNION ALL SELECT period_code, currency, 'posting', amount FROM ledger_export
    UNION ALL SELECT p.period_code, p.currency, i.document_class, i.amount
    FROM invoice_run i JOIN payment_trace p ON p.node_id = i.payment_id
)
SELECT period_code, currency, count(*) FILTER (kind = 'return') AS return_records,
       count(*) FILTER (kind = 'posting') AS postings,
       coalesce(sum(amount) FILTER (kind = 'posting'), 0)::DECIMAL(25,2) AS posted_amount,
       count(*) FILTER (kind = 'KR') AS invoices, count(*) FILTER (kind = 'KG') AS credit_notes,
       coalesce(sum(amount) FILTER (kind IN ('KR', 'KG')), 0)::DECIMAL(25,3) AS invoiced_amount
FROM entries
GROUP BY ALL
