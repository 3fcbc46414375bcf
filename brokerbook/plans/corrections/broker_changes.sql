-- The booked brokers and shares that the portfolio contradicts, with the kind of request that corrects each.
-- Uses: txn_keep_latest first_assignments
WITH due AS (
    SELECT t.txn_id, p.position_name, p.share_pct AS due_pct, true AS is_due
    FROM premium_txns t
    JOIN portfolio p
        ON p.active = 1 AND p.policy_no = t.order_id[4:11] AND p.position_name IS NOT NULL
       AND coalesce(p.host_bond_no, '0') = coalesce(t.bond_code, '0')
       AND coalesce(t.policy_year_date, t.movement_date) BETWEEN p.start_date AND p.end_date
    WHERE t.event_type IN ('Emision', 'Renovacion') AND t.stage_status IN ('ENVIADA', 'SIN MEDIADOR')
      AND t.txn_id IN (SELECT txn_id FROM txn_keep_latest)
    QUALIFY row_number() OVER (PARTITION BY t.txn_id, p.position_name
                               ORDER BY p.start_date DESC, p.share_pct DESC NULLS LAST) = 1
), booked AS (
    SELECT txn_id, position_name, (100 * coalesce(nullif(broker_share, 0), 1))::DECIMAL(20,3) AS booked_pct
    FROM first_assignments
    WHERE position_name IS NOT NULL AND txn_id IN (SELECT txn_id FROM due)
)
SELECT txn_id, position_name,
       CASE WHEN is_due IS NULL THEN 'REMOVE' WHEN booked_pct IS NULL THEN 'ADD'
            WHEN due_pct != booked_pct THEN 'RESHARE' END AS finding,
       booked_pct, due_pct,
       CASE WHEN txn_id NOT IN (SELECT txn_id FROM booked) THEN '-SINMED'
            WHEN txn_id IN (SELECT txn_id FROM commission_credits) THEN '-CRED' ELSE '-TXN' END AS request_kind,
       order_id, amount, compensation_date
FROM due FULL JOIN booked USING (txn_id, position_name) JOIN premium_txns USING (txn_id)
WHERE finding IS NOT NULL
