-- All pages of the saved portfolio searches.
-- Uses: named_brokers
WITH listed AS (
    SELECT p.*, b.territory, concat(b.first_name, ' ', b.surname) AS broker_name
    FROM portfolio p LEFT JOIN named_brokers b ON b.position_name = p.position_name
),
found AS (
    SELECT 'active' AS search_name, * FROM listed
    WHERE business_line IN ('CREDITO', 'CAUCION') AND start_date < DATE '2024-03-15' AND DATE '2024-03-15' < end_date
    UNION ALL SELECT 'direct', * FROM listed WHERE starts_with(position_name, '0000-')
    UNION ALL SELECT 'policy', * FROM listed WHERE policy_no = '00000777' AND position_name = '0001-0000'
    UNION ALL SELECT 'holder', * FROM listed WHERE holder_tax_id = 'ZY00000777'
    UNION ALL SELECT 'north', * FROM listed WHERE business_line = 'CREDITO' AND territory = 'DT NORTE'
)
SELECT search_name,
       row_number() OVER (PARTITION BY search_name ORDER BY position_name NULLS FIRST, policy_no NULLS FIRST,
           product_id NULLS FIRST, host_bond_no NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST,
           share_pct NULLS FIRST, active NULLS FIRST) AS result_no,
       (result_no + 999) // 1000 AS page_no, position_name, broker_name, policy_no, product_id, host_bond_no,
       start_date, end_date, share_pct, active
FROM found
