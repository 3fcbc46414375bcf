-- Outstanding premium by its age on 2024-12-16.
-- Uses: receipt_latest_state
SELECT operation_code[1:3] AS modality, currency_code,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' WHEN age > 180 THEN '181+' ELSE 'unknown' END AS age_band,
       count(*) AS receipt_count, count(DISTINCT operation_code) AS policy_count,
       sum(coalesce(total_amount, 0) - coalesce(collected_amount, 0))::DECIMAL(29,3) AS outstanding
FROM (SELECT *, DATE '2024-12-16' - issue_date AS age FROM receipt_latest_state)
WHERE status_code IN (21, 24)
GROUP BY ALL
