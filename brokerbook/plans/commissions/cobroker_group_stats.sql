-- The brokers of every premium movement.
-- Uses: commission_facts
SELECT period_code, policy_key, guarantee_code, risk_account, issue_month, movement_date, real_receipt_no, movement_no,
       movement_type, commission_type, count(DISTINCT broker || '-' || subkey) AS broker_count,
       min(channel) AS min_channel, max(channel) AS max_channel, min(rate) AS min_rate, max(rate) AS max_rate,
       min(broker || '-' || subkey) AS min_broker_key, max(broker || '-' || subkey) AS max_broker_key
FROM commission_facts
GROUP BY ALL
