-- The payment that each credit ends in, found from the payments downwards, which no loop can reach.
WITH RECURSIVE below AS (
    SELECT node_id, node_id AS payment_id, 0 AS hop_count FROM payment_trace WHERE kind = 'PAYMENT'
    UNION ALL
    SELECT n.node_id, b.payment_id, b.hop_count + 1
    FROM below b JOIN payment_trace n ON n.target_id = b.node_id AND n.kind <> 'PAYMENT'
)
SELECT c.credit_id, b.payment_id, b.hop_count
FROM commission_credits c LEFT JOIN below b ON b.node_id = c.measurement_id
