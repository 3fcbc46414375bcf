-- One row per entry of every transaction's assignment list.
SELECT txn_id, set_no::INT AS set_no, entry.position_name, entry.broker_share, entry.special_rate
FROM (SELECT txn_id, unnest(assignments) AS entry, generate_subscripts(assignments, 1) AS set_no FROM premium_txns)
