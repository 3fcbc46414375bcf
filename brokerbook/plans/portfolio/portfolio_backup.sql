-- Each day's copy has the totals of the portfolio itself.
WITH totals AS (
    SELECT business_line, count(*) AS row_count, count(DISTINCT policy_no) AS policy_count,
           sum(premium)::DECIMAL(28,3) AS premium_total
    FROM portfolio
    GROUP BY business_line
)
SELECT *, snapshot_date < DATE '2024-09-16' AS expired
FROM (SELECT unnest([DATE '2024-09-15', DATE '2024-09-16', DATE '2024-12-16']) AS snapshot_date, * FROM totals)
