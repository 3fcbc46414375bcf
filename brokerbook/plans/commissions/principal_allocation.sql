-- Every commission with its premium, which only a movement's principal broker keeps.
-- Uses: commission_facts cobroker_group_stats
SELECT credit_id,
       coalesce(CASE WHEN coalesce(broker_count, 0) < 2 THEN true
                     WHEN rate < max_rate THEN false
                     WHEN rate = max_rate AND rate > min_rate THEN true
                     WHEN channel = max_channel AND channel = min_channel THEN broker || '-' || subkey = min_broker_key
                     ELSE channel = max_channel END, false) AS keeps_premium,
       if(keeps_premium, issued_premium, 0) AS issued_premium,
       if(keeps_premium, collected_premium, 0) AS collected_premium,
       if(keeps_premium, issued_premium_fx, 0) AS issued_premium_fx,
       if(keeps_premium, collected_premium_fx, 0) AS collected_premium_fx, issued_commission, collected_commission
FROM commission_facts f
LEFT JOIN cobroker_group_stats g
    ON g.period_code = f.period_code AND g.policy_key = f.policy_key AND g.guarantee_code = f.guarantee_code
   AND g.risk_account = f.risk_account AND g.issue_month IS NOT DISTINCT FROM f.issue_month
   AND g.movement_date = f.movement_date AND g.real_receipt_no = f.real_receipt_no AND g.movement_no = f.movement_no
   AND g.movement_type = f.movement_type AND g.commission_type = f.commission_type
