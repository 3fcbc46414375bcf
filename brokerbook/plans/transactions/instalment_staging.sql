-- The transactions for the instalments that are due on 2024-12-16.
SELECT concept_code AS order_id, (year(planned_date) * 100 + month(planned_date))::INT AS line_no, '0' AS subline,
       CASE WHEN kind = 'SUBVENCION' AND pay_type = 'fijo' THEN 'SUBF'
            WHEN kind = 'SUBVENCION' AND pay_type = 'minimo_garantizado' THEN 'SUBC'
            WHEN kind = 'PRESTAMO' AND amount > 0 THEN 'PRESP'
            WHEN kind = 'PRESTAMO' AND amount < 0 THEN 'PRESC'
            WHEN kind = 'EMBARGO' THEN 'EMB'
            WHEN kind = 'GASTO_DE_AGENCIA' THEN 'GA'
            WHEN kind = 'MEDIOS_VINCULADOS_A_MEDIADORES' THEN 'MED'
            WHEN kind = 'GESTION_DE_BENEFICIOS_SOCIALES' THEN 'BS' END AS event_type,
       0::DECIMAL(15,2) AS txn_amount, amount AS instalment_amount, 'EUR' AS currency,
       coalesce(actual_date, DATE '2024-12-16') AS compensation_date, position_name, business_unit
FROM instalments
WHERE (status = 'PTE_PAGO' OR status = 'PENDIENTE' AND kind IN ('PRESTAMO', 'EMBARGO'))
  AND if(kind = 'EMBARGO' OR kind = 'PRESTAMO' AND amount < 0, planned_date, actual_date) <= DATE '2024-12-16'
