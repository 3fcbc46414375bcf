-- Every calculation run with its period.
-- Uses: live_codes
SELECT c.period_code, c.run_no, count(*) AS credit_count,
       p.classifier_id AS period_id, p.label AS period_name, p.calendar, p.start_date, p.end_date
FROM commission_credits c LEFT JOIN live_codes p ON p.category = 'PERIOD' AND p.code = c.period_code
GROUP BY ALL
