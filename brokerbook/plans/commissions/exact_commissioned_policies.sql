-- The true numbers of policies and orders with commission, which the estimates must come close to.
SELECT coalesce(b.territory, 'UNKNOWN') AS territory, coalesce(c.period_code, 'ALL') AS period_code,
       count(*) AS credit_count, count(DISTINCT order_id[1:11]) AS policies, count(DISTINCT order_id) AS orders
FROM commission_credits c JOIN premium_txns USING (txn_id) LEFT JOIN brokers b USING (position_id)
WHERE order_id IS NOT NULL
GROUP BY coalesce(b.territory, 'UNKNOWN'), ROLLUP (c.period_code)
