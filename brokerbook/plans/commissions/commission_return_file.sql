-- Every return row's 592-character record and its place in the period's file.
-- Uses: return_contra_rows commission_facts
WITH padded AS (
    SELECT credit_id, is_contra, r.period_code,
           [repeat('0', x.width - length(coalesce(x.content, ''))) || coalesce(x.content, '') FOR x IN [
               {content: strftime(compensation_date, '%Y%m'), width: 6}, {content: policy_key, width: 19},
               {content: guarantee_code, width: 2}, {content: risk_account, width: 1},
               {content: if(r.broker = '0000', '1', r.channel), width: 1}, {content: r.broker, width: 4},
               {content: r.territory_code, width: 3}, {content: issue_month, width: 6},
               {content: currency_code, width: 3}, {content: strftime(movement_date, '%Y%m%d'), width: 8},
               {content: real_receipt_no, width: 6}, {content: movement_no, width: 4},
               {content: movement_type, width: 3}, {content: r.subkey, width: 4},
               {content: commission_type::VARCHAR, width: 3}]] AS t,
           [printf('%017d', abs(n) // 10) || chr((if(n < 0, 112, 48) + abs(n) % 10)::INT) FOR n IN [
               (coalesce(x, 0) * 1000)::HUGEINT FOR x IN [
                   r.issued_premium, if(r.broker = '0000', 0, r.issued_commission),
                   r.collected_premium, if(r.broker = '0000', 0, r.collected_commission),
                   r.issued_premium_fx, r.issued_commission_fx, r.collected_premium_fx, r.collected_commission_fx,
                   rate::DECIMAL(9,4) * 10]]] AS a
    FROM return_contra_rows r JOIN commission_facts f USING (credit_id)
),
records AS (
    SELECT *, 'HECHO02' || array_to_string(t[1:8], '') || repeat('0', 162) || array_to_string(a[1:4], '')
              || repeat('0', 36) || right(a[9], 5) || array_to_string(t[9:15], '') || repeat('0', 36)
              || array_to_string(a[5:8], '') || repeat('0', 126) || t[9] AS line,
           length(line) = 592 AS fits
    FROM padded
)
SELECT credit_id, is_contra, period_code,
       CASE WHEN fits THEN row_number() OVER (PARTITION BY period_code, fits
           ORDER BY t[2], t[3], t[4], t[8], t[11], t[12], t[13], t[6] DESC, credit_id, is_contra) END AS record_no,
       CASE WHEN fits THEN line END AS record
FROM records
