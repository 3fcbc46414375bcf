-- Each allocated commission and its mirror on the direct channel.
-- Uses: commission_facts principal_allocation
WITH own AS (
    SELECT credit_id, false AS is_contra, period_code, broker, subkey, channel, territory_code, a.issued_premium,
           a.collected_premium, a.issued_premium_fx, a.collected_premium_fx, f.issued_commission,
           f.collected_commission, f.issued_commission_fx, f.collected_commission_fx
    FROM commission_facts f JOIN principal_allocation a USING (credit_id)
)
SELECT * FROM own
UNION ALL
SELECT credit_id, true, period_code, '0000', subkey, channel, '000', -issued_premium, -collected_premium,
       -issued_premium_fx, -collected_premium_fx, issued_commission, collected_commission, 0, 0
FROM own
