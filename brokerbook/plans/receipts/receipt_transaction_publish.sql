-- Per file, the events held back and the rows published.
-- Uses: receipt_file_load receipt_broker_attribution
WITH events AS (
    SELECT row_id, batch, outcome, risk_amount, count(position_name) AS brokers
    FROM receipt_file_load JOIN receipt_broker_attribution USING (row_id)
    GROUP BY ALL
)
SELECT batch, count(row_id) AS event_count, count(*) FILTER (outcome = 'NO_CARTERA') AS no_portfolio,
       count(*) FILTER (outcome = 'SIN MEDIADOR') AS no_broker,
       count(*) FILTER (outcome = 'ASSIGNED') AS published_txns,
       coalesce(sum(brokers), 0)::BIGINT AS published_assignments,
       coalesce(sum(risk_amount) FILTER (outcome = 'ASSIGNED'), 0)::DECIMAL(28,3) AS published_amount
FROM (SELECT DISTINCT batch FROM receipt_feed) LEFT JOIN events USING (batch)
GROUP BY batch
