-- The settlement headers, numbered in key order.
-- Uses: service_commission_history named_brokers live_classifiers live_codes
WITH headers AS (
    SELECT batch, position_name, country_code, closing_month, currency_code,
           row_number() OVER (ORDER BY batch, position_name NULLS FIRST, country_code NULLS FIRST,
                              closing_month NULLS FIRST, currency_code NULLS FIRST) AS header_id,
           CASE WHEN regexp_full_match(closing_month, '[0-9]{4}(0[1-9]|1[0-2])') AND closing_month > '0001'
                THEN last_day(strptime(closing_month, '%Y%m')) END AS settlement_date,
           count(*) AS line_count, sum(collected_premium)::DECIMAL(28,3) AS collected_premium,
           sum(collected_commission)::DECIMAL(28,3) AS collected_commission
    FROM service_commission_history
    WHERE state = 'ENVIADA'
    GROUP BY batch, position_name, country_code, closing_month, currency_code
)
SELECT h.batch, h.position_name, h.country_code, h.closing_month, h.currency_code, h.header_id,
       if(b.first_name IS NULL, b.surname, b.first_name || ' ' || b.surname) AS broker_name, n.label AS country,
       e.label AS entity, if(c.code IS NULL, '', c.iso) AS currency, h.settlement_date, p.code AS period_code,
       h.line_count, h.collected_premium, h.collected_commission
FROM headers h
LEFT JOIN named_brokers b ON b.position_name = h.position_name
LEFT JOIN live_codes n ON n.category = 'COUNTRY' AND n.code = h.country_code::VARCHAR
LEFT JOIN live_codes e ON e.category = 'ENTITY' AND e.code = h.country_code::VARCHAR
LEFT JOIN live_codes c ON c.category = 'CURRENCY' AND c.code = h.currency_code
LEFT JOIN live_classifiers p
    ON p.category = 'PERIOD' AND p.calendar = 'Main Monthly Calendar'
   AND p.start_date >= date_trunc('month', h.settlement_date) AND p.end_date <= h.settlement_date + 1
QUALIFY row_number() OVER (PARTITION BY h.header_id ORDER BY p.classifier_id) = 1
