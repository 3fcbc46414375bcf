-- The complete postings, as the ledger files hold them.
-- Uses: ledger_postings
SELECT period_code, run_no, entity, country, posting_date, posting_date AS document_date,
       'BROKER COMMISSIONS' AS reference, movement_type, status_flag, premium_flag, risk_code, person_type,
       broker_type, modality, policy_no, receipt_no, '' AS invoice_no, currency, amount, host_id, tax_id
FROM ledger_postings
WHERE COLUMNS(*) IS NOT NULL
