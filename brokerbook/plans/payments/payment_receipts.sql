-- A receipt for each unreceipted payment with a regular deposit behind it.
-- Uses: live_codes
WITH payable AS (
    SELECT p.* REPLACE (d.prefix AS prefix)
    FROM payment_trace p
    JOIN payment_trace a ON a.kind = 'APPLIED' AND a.target_id = p.node_id
    JOIN payment_trace d ON d.kind = 'DEPOSIT' AND d.target_id = a.node_id AND d.currency = a.currency
    WHERE p.kind = 'PAYMENT' AND p.receipted IS NOT TRUE AND d.deposit_name <> 'D_SP_Ajustes_Manuales'
    QUALIFY row_number() OVER (PARTITION BY p.node_id ORDER BY d.node_id) = 1
)
SELECT p.node_id AS payment_id, p.period_code, b.position_name, p.amount, p.currency,
       if(p.prefix IS NULL, '', p.prefix || b.host_id) AS vendor_code, e.label AS entity,
       '000' || if(b.business_unit = 'Portugal', 'V', m.label) AS pay_terms,
       if(p.earning_code = 'SIN_PAGO', 'SIN_PAGO', g.label) AS concept,
       if(p.earning_code = 'SIN_PAGO', 'INFO', 'PENDIENTE') AS state
FROM payable p
LEFT JOIN brokers b ON b.position_id = p.position_id
LEFT JOIN live_codes e ON e.category = 'ENTITY' AND e.code = if(p.prefix = 'F', '28', b.country_code)
LEFT JOIN live_codes m ON m.category = 'PAY_METHOD' AND m.code = b.payment_form || if(b.self_billing, '1', '0')
LEFT JOIN live_codes g ON g.category = 'EARNING' AND g.code = p.earning_code
