-- Every receipt's highest-numbered movement, with its lines collapsed.
-- Uses: receipt_history
SELECT operation_code, bond_code, receipt_no, operation_code[1:11] || printf('%06d', receipt_no) AS order_id,
       movement_no, min(real_receipt_no) AS real_receipt_no, max(movement_type) AS movement_type,
       max(status_code) AS status_code, max(status_date) AS status_date, max(issue_date) AS issue_date,
       max(collection_date) AS collection_date, max(total_amount) AS total_amount,
       max(collected_amount) AS collected_amount, max(currency_code) AS currency_code,
       max(insured_name) AS insured_name
FROM receipt_history
GROUP BY operation_code, bond_code, receipt_no, movement_no
QUALIFY row_number() OVER (PARTITION BY operation_code, bond_code, receipt_no ORDER BY movement_no DESC NULLS LAST) = 1
