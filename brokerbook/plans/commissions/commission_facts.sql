-- Signed issued and collected premium and commission for every commission.
-- Uses: premium_commissions first_assignments
WITH amounts AS (
    SELECT c.credit_id, c.period_code, c.rate, t.* EXCLUDE (amount), b.broker, b.subkey, b.channel, b.territory_code,
           event_code IN ('E', 'AE') AS issues, event_code IN ('C', 'AC') AS collects,
           if(event_code IN ('AE', 'AC'), -t.amount, t.amount)::DECIMAL(38,3) * coalesce(a.broker_share, 1) AS premium,
           if(event_code IN ('AE', 'AC'), -c.amount, c.amount)::DECIMAL(38,3) AS commission
    FROM premium_commissions c
    JOIN premium_txns t ON t.txn_id = c.txn_id AND t.real_receipt_no IS NOT NULL
    LEFT JOIN brokers b ON b.position_id = c.position_id
    LEFT JOIN first_assignments a ON a.txn_id = t.txn_id AND a.position_name = b.position_name
)
SELECT credit_id, period_code,
       if(order_id[1:3] = '098', '091' || order_id[4:11], order_id[1:11]) || strftime(policy_year_date, '%Y%m%d')
           AS policy_key,
       guarantee_code, risk_account, strftime(issue_date, '%Y%m') AS issue_month, movement_date, real_receipt_no,
       movement_no, if(contains(movement_type, 'Recibo'), movement_no, movement_type) AS movement_type,
       CASE event_type WHEN 'Emision' THEN 1 WHEN 'Renovacion' THEN 2 ELSE 0 END AS commission_type,
       compensation_date, currency_code, broker, subkey, channel, territory_code, rate,
       if(issues, round(premium, 2), 0)::DECIMAL(20,2) AS issued_premium,
       if(collects, round(premium, 2), 0)::DECIMAL(20,2) AS collected_premium,
       if(issues, round(premium * fx_rate, 2), 0)::DECIMAL(26,2) AS issued_premium_fx,
       if(collects, round(premium * fx_rate, 2), 0)::DECIMAL(26,2) AS collected_premium_fx,
       if(issues, commission, 0)::DECIMAL(15,3) AS issued_commission,
       if(collects, commission, 0)::DECIMAL(15,3) AS collected_commission,
       if(issues, round(commission * fx_rate, 3), 0)::DECIMAL(26,3) AS issued_commission_fx,
       if(collects, round(commission * fx_rate, 3), 0)::DECIMAL(26,3) AS collected_commission_fx
FROM amounts
