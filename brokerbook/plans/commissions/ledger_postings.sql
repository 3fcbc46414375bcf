-- One coded posting per commission that no earlier run of its period covers.
-- Uses: premium_commissions txn_enrichment
WITH eligible AS (
    SELECT c.*, t.* EXCLUDE (txn_id, amount, currency)
    FROM premium_commissions c JOIN premium_txns t ON t.txn_id = c.txn_id
    WHERE c.amount <> 0 AND t.skip_ledger IS NOT TRUE
      AND t.movement_type IN ('12', '13', '15', '21', '55', '60', '61', '62', '70')
)
SELECT credit_id, period_code, run_no, x.entity, x.country_iso AS country,
       strftime(compensation_date, '%Y%m%d') AS posting_date, movement_type,
       if(status_code IN ('12', '22'), 'X', 'Y') AS status_flag, if(amount > 0, 'P', 'E') AS premium_flag, risk_code,
       b.person_type, b.broker_type, order_id[1:3] AS modality,
       repeat('0', 8 - length(policy_no)) || policy_no AS policy_no,
       coalesce(repeat('0', 6 - length(real_receipt_no)) || real_receipt_no, '000000') AS receipt_no,
       currency, round(amount, 2)::DECIMAL(15,2) AS amount, b.host_id, b.tax_id
FROM eligible c
JOIN txn_enrichment x USING (txn_id)
LEFT JOIN brokers b ON b.position_id = c.position_id
WHERE NOT EXISTS (SELECT 1 FROM eligible e
                  WHERE e.period_code = c.period_code AND e.run_no < c.run_no AND e.order_id = c.order_id
                    AND e.line_no = c.line_no AND e.subline = c.subline)
