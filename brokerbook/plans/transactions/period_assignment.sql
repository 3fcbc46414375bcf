-- Every transaction's monthly period and that period's latest run.
-- Uses: live_classifiers
SELECT t.txn_id, p.code AS period_code, p.label AS period_name,
       (SELECT max(run_no) FROM commission_credits c WHERE c.period_code = p.code) AS latest_run
FROM premium_txns t
LEFT JOIN live_classifiers p
    ON p.category = 'PERIOD' AND p.calendar = 'Main Monthly Calendar'
   AND p.start_date >= date_trunc('month', t.compensation_date) AND p.end_date <= last_day(t.compensation_date) + 1
QUALIFY row_number() OVER (PARTITION BY t.txn_id ORDER BY p.classifier_id) = 1
