-- The premium that reversals and their rebookings move, per broker and currency.
-- Uses: reprocess_reversals reprocess_rebookings
WITH pairs AS (
    SELECT true AS reverses, * FROM reprocess_reversals
    UNION ALL SELECT false, * FROM reprocess_rebookings SEMI JOIN reprocess_reversals USING (request_id)
),
premiums AS (
    SELECT p.*, t.currency_code,
           round(if(p.event_code IN ('AE', 'AC'), -p.amount, p.amount)::DECIMAL(38,3) * p.broker_share, 2) AS premium
    FROM pairs p JOIN reprocess_requests r USING (request_id) JOIN premium_txns t ON t.txn_id = r.txn_id
)
SELECT position_name, currency_code, count(*) FILTER (reverses) AS reversals,
       count(*) FILTER (NOT reverses) AS rebookings,
       coalesce(sum(premium) FILTER (event_code IN ('E', 'AE')), 0)::DECIMAL(30,2) AS issued_change,
       coalesce(sum(premium) FILTER (event_code IN ('C', 'AC')), 0)::DECIMAL(30,2) AS collected_change
FROM premiums
GROUP BY ALL
