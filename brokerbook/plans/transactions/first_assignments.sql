-- Each transaction's first assignment to each position.
-- Uses: txn_assignments
SELECT * FROM txn_assignments
QUALIFY row_number() OVER (PARTITION BY txn_id, position_name ORDER BY set_no) = 1
