-- Each order's states, as its latest transaction carries them.
SELECT order_id, issued_state, collected_state FROM premium_txns
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY txn_id DESC) = 1
