-- The orders that the new receipts pay.
-- Uses: payment_lines order_states
SELECT order_id, true AS settled, DATE '2024-12-16' AS settled_date, count(DISTINCT payment_id) AS receipt_count,
       issued_state, collected_state
FROM payment_lines JOIN order_states USING (order_id)
WHERE credit_id IS NOT NULL
GROUP BY ALL
