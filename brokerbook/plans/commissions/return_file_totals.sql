-- The totals that each period's return must show when it is read back.
-- Uses: return_contra_rows commission_return_file
SELECT r.period_code, count(*) AS record_count,
       sum(coalesce(issued_premium, 0))::DECIMAL(28,3) AS issued_premium,
       sum(coalesce(collected_premium, 0))::DECIMAL(28,3) AS collected_premium,
       sum(coalesce(issued_premium_fx, 0))::DECIMAL(28,3) AS issued_premium_fx,
       sum(coalesce(collected_premium_fx, 0))::DECIMAL(28,3) AS collected_premium_fx,
       sum(if(broker = '0000', 0, coalesce(issued_commission, 0)))::DECIMAL(28,3) AS issued_commission,
       sum(if(broker = '0000', 0, coalesce(collected_commission, 0)))::DECIMAL(28,3) AS collected_commission,
       sum(coalesce(issued_commission_fx, 0))::DECIMAL(28,3) AS issued_commission_fx,
       sum(coalesce(collected_commission_fx, 0))::DECIMAL(28,3) AS collected_commission_fx
FROM return_contra_rows r JOIN commission_return_file f USING (credit_id, is_contra)
WHERE f.record IS NOT NULL
GROUP BY r.period_code
