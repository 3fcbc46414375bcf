-- The sent assignments against the credits, per transaction and broker.
WITH sent AS (
    SELECT txn_id, entry.position_name, count(*) AS entries
    FROM (SELECT txn_id, unnest(assignments) AS entry FROM premium_txns WHERE stage_status = 'ENVIADA')
    GROUP BY ALL
), credited AS (
    SELECT txn_id, position_name, count(*) AS credits, sum(coalesce(signed_amount, amount)) AS amount
    FROM commission_credits LEFT JOIN brokers USING (position_id)
    GROUP BY ALL
), pairs AS (
    SELECT coalesce(s.txn_id, c.txn_id) AS txn_id, coalesce(s.position_name, c.position_name) AS position_name,
           entries, credits, amount
    FROM sent s FULL JOIN credited c
        ON s.txn_id IS NOT DISTINCT FROM c.txn_id AND s.position_name IS NOT DISTINCT FROM c.position_name
)
SELECT txn_id, position_name, coalesce(entries, 0) AS assignment_count, coalesce(credits, 0) AS credit_count,
       coalesce(amount, 0)::DECIMAL(25,3) AS credited_amount,
       CASE WHEN txn_id IS NULL OR position_name IS NULL THEN 'UNIDENTIFIED' WHEN credits IS NULL THEN 'UNCREDITED'
            WHEN entries IS NULL THEN 'UNASSIGNED' ELSE 'MATCHED' END AS verdict
FROM pairs
