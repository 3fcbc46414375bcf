-- Every instalment after runs on 2024-10-31, 2024-12-02 and 2024-12-16, with its transaction if it was staged.
WITH dated AS (
    SELECT *, (
        SELECT min(run_day)
        FROM (VALUES (DATE '2024-10-31'), (DATE '2024-12-02'), (DATE '2024-12-16')) runs (run_day)
        WHERE (status = 'PTE_PAGO' OR status = 'PENDIENTE' AND kind IN ('PRESTAMO', 'EMBARGO'))
          AND if(kind = 'EMBARGO' OR kind = 'PRESTAMO' AND amount < 0, planned_date, actual_date) <= run_day
    ) AS staged_on
    FROM instalments
)
SELECT concept_code, kind, position_name, amount, planned_date, actual_date,
       if(staged_on IS NULL, status, 'PTE_LIQ') AS status, staged_on,
       CASE WHEN staged_on IS NULL THEN NULL
            WHEN kind = 'SUBVENCION' THEN MAP {'fijo': 'SUBF', 'minimo_garantizado': 'SUBC'}[pay_type]
            WHEN kind = 'PRESTAMO' THEN MAP {1: 'PRESP', -1: 'PRESC'}[sign(amount)]
            ELSE MAP {'EMBARGO': 'EMB', 'GASTO_DE_AGENCIA': 'GA', 'MEDIOS_VINCULADOS_A_MEDIADORES': 'MED',
                      'GESTION_DE_BENEFICIOS_SOCIALES': 'BS'}[kind] END AS event_type,
       if(staged_on IS NULL, NULL, coalesce(actual_date, staged_on)) AS compensation_date,
       if(staged_on IS NULL, NULL, amount) AS staged_amount
FROM dated
