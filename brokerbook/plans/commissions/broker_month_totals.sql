-- Each broker's premium and commission per month and currency.
-- Uses: return_contra_rows commission_facts
SELECT r.period_code, r.broker, f.currency_code, count(*) AS row_count,
       sum(coalesce(r.issued_premium, 0))::DECIMAL(30,2) AS issued_premium,
       sum(coalesce(r.collected_premium, 0))::DECIMAL(30,2) AS collected_premium,
       sum(if(r.broker = '0000', 0, coalesce(r.issued_commission, 0)))::DECIMAL(25,3) AS issued_commission,
       sum(if(r.broker = '0000', 0, coalesce(r.collected_commission, 0)))::DECIMAL(25,3) AS collected_commission
FROM return_contra_rows r JOIN commission_facts f USING (credit_id)
GROUP BY ALL
