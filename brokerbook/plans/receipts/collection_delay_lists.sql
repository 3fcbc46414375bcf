-- Every delay from issue to collection per modality and payment form, among which the quantiles must rank.
-- Uses: receipt_history
SELECT operation_code[1:3] AS modality, payment_form, list(collection_date - issue_date) AS delays
FROM receipt_history
WHERE movement_type = 13 AND status_code = 22 AND collection_date - issue_date IS NOT NULL
GROUP BY ALL
