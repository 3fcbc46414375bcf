-- The invoices and credit notes of a run on 2024-12-16.
-- Uses: payment_receipts opening_counters
WITH numbered AS (
    SELECT r.*, coalesce(c.entity_digit, if(r.entity = 'CE14', 9, 0)) AS digit,
           coalesce(c.last_number, 0)
               + row_number() OVER (PARTITION BY r.position_name, r.entity ORDER BY r.period_code, r.payment_id)
               AS invoice_number
    FROM payment_receipts r
    JOIN payment_trace p ON p.node_id = r.payment_id
    LEFT JOIN brokers b ON b.position_id = p.position_id
    LEFT JOIN opening_counters c ON c.position_name = r.position_name AND c.entity = r.entity AND c.fiscal_year = 2024
    WHERE r.state = 'PENDIENTE' AND b.self_billing IS NOT TRUE
)
SELECT payment_id, printf('24%d%05d', digit, invoice_number) AS invoice_ref, invoice_number,
       DATE '2024-12-16' AS invoice_date, position_name, entity, vendor_code, amount, currency,
       if(amount >= 0, 'KR', 'KG') AS document_class, if(amount >= 0, '31', '21') AS posting_key, pay_terms
FROM numbered
