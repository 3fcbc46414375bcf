-- Each broker's monthly earnings and payments with a running balance.
-- Uses: service_commission_history instalment_staging
WITH entries AS (
    SELECT position_name, currency, period_code AS month_code, 'commission' AS kind,
           coalesce(signed_amount, amount) AS amount
    FROM commission_credits JOIN brokers USING (position_id)
    UNION ALL SELECT position_name, currency, period_code, 'paid', amount
    FROM payment_trace JOIN brokers USING (position_id) WHERE kind = 'PAYMENT'
    UNION ALL SELECT position_name, 'EUR', closing_month, 'service', collected_commission
    FROM service_commission_history WHERE state = 'ENVIADA'
    UNION ALL SELECT position_name, 'EUR', strftime(compensation_date, '%Y%m'), 'instalment', instalment_amount
    FROM instalment_staging
),
months AS (
    SELECT position_name, currency, month_code,
           coalesce(sum(amount) FILTER (kind = 'commission'), 0)::DECIMAL(28,3) AS commissions,
           coalesce(sum(amount) FILTER (kind = 'service'), 0)::DECIMAL(28,3) AS service_commissions,
           coalesce(sum(amount) FILTER (kind = 'instalment'), 0)::DECIMAL(28,3) AS instalments,
           coalesce(sum(amount) FILTER (kind = 'paid'), 0)::DECIMAL(28,3) AS paid
    FROM entries
    WHERE position_name IS NOT NULL AND currency IS NOT NULL AND month_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(commissions + service_commissions + instalments - paid)
              OVER (PARTITION BY position_name, currency ORDER BY month_code) AS balance
FROM months
