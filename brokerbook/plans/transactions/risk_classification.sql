-- Guarantee and risk account, derived from the packed risk code where they are missing.
WITH packed AS (
    SELECT *, CASE WHEN regexp_full_match(risk_code, '[0-9]{7}') THEN risk_code::INT END AS n,
           CASE WHEN regexp_matches(order_id, '^[0-9]{3}') THEN order_id[1:3]::INT END AS modality
    FROM premium_txns
),
parts AS (SELECT *, n // 1000000 AS cover, n // 10000 % 100 AS g, n // 100 % 100 AS r, n % 100 AS s FROM packed)
SELECT txn_id,
       coalesce(guarantee_code, CASE
           WHEN modality < 341 THEN CASE
               WHEN g = 1 AND r = 1 THEN '1' WHEN g = 1 AND r = 2 THEN '2' WHEN g = 2 AND r = 1 THEN '4'
               WHEN g = 2 AND r = 2 THEN '5' WHEN g = 4 THEN '3' WHEN g = 24 THEN '24' END
           WHEN modality >= 341 AND g = 1 THEN CASE
               WHEN r = 1 AND s = 1 THEN '6' WHEN r = 1 AND s = 2 THEN '7' WHEN r = 2 AND s = 2 THEN '2' END
       END) AS guarantee_code,
       coalesce(risk_account, CASE WHEN cover = 1 THEN '1' WHEN cover IN (2, 3) THEN '2' END) AS risk_account
FROM parts
