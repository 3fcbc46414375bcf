-- All pages of the saved searches for commission rates in force.
-- Uses: broker_plans
WITH current_plans AS (
    SELECT * FROM broker_plans WHERE start_date < DATE '2024-12-16' AND DATE '2024-12-16' < end_date
),
found AS (
    SELECT 'today' AS search_name, * FROM current_plans
    UNION ALL SELECT 'manager', * FROM current_plans WHERE trim(manager, ' ') = 'Velzu Tormel'
    UNION ALL SELECT 'surety', * FROM broker_plans
    WHERE start_date < DATE '2024-07-01' AND DATE '2024-07-01' < end_date AND business_line = 'CAUCION'
      AND business_unit = 'Spain' AND territory = 'DT CENTRO'
)
SELECT search_name,
       row_number() OVER (PARTITION BY search_name
           ORDER BY position_name NULLS FIRST, business_line DESC NULLS LAST, position_id, place) AS result_no,
       (result_no + 999) // 1000 AS page_no, result_no <= 58000 AS within_cap, position_name, territory, business_line,
       product_id, strftime(start_date, '%d/%m/%Y') AS valid_from, strftime(end_date, '%d/%m/%Y') AS valid_to,
       issue_rate, renewal_rate
FROM found
