-- The counters after that run.
-- Uses: invoice_run opening_counters
WITH series AS (SELECT position_name, entity, 2024 AS fiscal_year, count(*) AS issued FROM invoice_run GROUP BY ALL)
SELECT position_name, entity, fiscal_year, coalesce(entity_digit, if(entity = 'CE14', 9, 0)) AS entity_digit,
       coalesce(last_number, 0) + coalesce(issued, 0) AS last_number, coalesce(issued, 0) AS issued
FROM opening_counters FULL JOIN series USING (position_name, entity, fiscal_year)
