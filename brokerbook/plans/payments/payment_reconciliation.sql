-- Each payable receipt's amount against the sum of its traced lines.
-- Uses: payment_receipts payment_lines
SELECT r.payment_id, r.position_name, r.currency, r.amount, count(l.credit_id) AS line_count,
       coalesce(sum(l.amount), 0)::DECIMAL(25,3) AS traced_amount, r.amount - traced_amount AS difference,
       CASE WHEN line_count = 0 THEN 'UNTRACED' WHEN abs(difference) <= 0.01 THEN 'BALANCED' ELSE 'DIFFERENT' END
           AS verdict
FROM payment_receipts r LEFT JOIN payment_lines l ON l.payment_id = r.payment_id AND l.credit_id IS NOT NULL
WHERE r.state = 'PENDIENTE'
GROUP BY r.payment_id, r.position_name, r.currency, r.amount
