-- Monthly service commission totals over each file's latest delivery.
-- Uses: service_commission_history
SELECT position_name, country_code, closing_month, currency_code, count(*) AS line_count,
       count(DISTINCT batch) AS file_count, sum(collected_premium)::DECIMAL(28,3) AS collected_premium,
       sum(collected_commission)::DECIMAL(28,3) AS collected_commission
FROM service_commission_history
WHERE state = 'ENVIADA'
GROUP BY ALL
