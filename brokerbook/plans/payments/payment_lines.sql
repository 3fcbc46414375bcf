-- The credits that each new receipt pays, found from the payment downwards, or else a placeholder.
-- Uses: payment_receipts
WITH traced AS (
    SELECT r.payment_id, c.credit_id,
           if(r.state = 'INFO', r.amount, coalesce(c.signed_amount, c.amount)) AS line_amount,
           t.order_id, t.policy_no, t.real_receipt_no, t.bond_code
    FROM payment_receipts r
    JOIN payment_trace a ON a.kind = 'APPLIED' AND a.target_id = r.payment_id
    JOIN payment_trace d ON d.kind = 'DEPOSIT' AND d.target_id = a.node_id AND d.currency = a.currency
    JOIN payment_trace i ON i.kind = 'INCENTIVE' AND i.target_id = d.node_id
    JOIN payment_trace m ON m.kind = 'MEASUREMENT' AND m.target_id = i.node_id
    LEFT JOIN payment_trace s ON s.kind = 'MEASUREMENT' AND s.target_id = m.node_id
    JOIN commission_credits c ON c.measurement_id = coalesce(s.node_id, m.node_id)
    JOIN premium_txns t ON t.txn_id = c.txn_id AND t.order_id IS NOT NULL AND t.event_type IS NOT NULL
    WHERE line_amount <> 0
)
SELECT payment_id, credit_id, coalesce(line_amount, amount) AS amount, coalesce(order_id, '000000') AS order_id,
       if(NOT regexp_matches(policy_no, '[^0-9+.-]'), policy_no, '0') AS policy_no,
       if(NOT regexp_matches(real_receipt_no, '[^0-9+.-]'), real_receipt_no, '0') AS receipt_no,
       if(NOT regexp_matches(bond_code, '[^0-9+.-]'), bond_code, '0') AS bond_code
FROM payment_receipts LEFT JOIN traced USING (payment_id)
