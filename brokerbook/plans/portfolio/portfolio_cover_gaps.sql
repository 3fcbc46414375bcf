WITH held AS (
    SELECT *, coalesce(host_bond_no, '0') AS bond FROM portfolio WHERE active = 1 AND policy_no IS NOT NULL
), days AS (
    SELECT DISTINCT * FROM (
        SELECT policy_no, bond, unnest([effect_date, expiry_date + 1, start_date, end_date + 1]) AS day FROM held
    ) WHERE day IS NOT NULL
), shares AS (
    SELECT policy_no, bond, day, position_name, if(position_name IS NULL, NULL, share_pct) AS share
    FROM days JOIN held USING (policy_no, bond) WHERE day BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY policy_no, bond, day, position_name ORDER BY start_date DESC, share_pct DESC NULLS LAST
    ) = 1
), insured AS (
    SELECT policy_no, bond, day, bool_or(day BETWEEN effect_date AND expiry_date) AS is_insured
    FROM days JOIN held USING (policy_no, bond) GROUP BY ALL
), judged AS (
    SELECT policy_no, bond, day, count(position_name) AS broker_count, coalesce(sum(share), 0) AS share_total,
           CASE WHEN is_insured IS NOT TRUE THEN NULL WHEN count(s.day) = 0 THEN 'NO_CARTERA'
                WHEN broker_count = 0 THEN 'SIN MEDIADOR' WHEN share_total > 100 THEN 'OVER'
                WHEN share_total < 100 THEN 'UNDER' END AS finding
    FROM insured LEFT JOIN shares s USING (policy_no, bond, day) GROUP BY policy_no, bond, day, is_insured
), turns AS (
    SELECT *, finding || ' ' || broker_count || ' ' || share_total AS state FROM judged
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_no, bond ORDER BY day)
), stretches AS (
    SELECT *, lead(day) OVER (PARTITION BY policy_no, bond ORDER BY day) AS next_day FROM turns
)
SELECT policy_no, bond, day AS first_day, next_day - 1 AS last_day, next_day - day AS day_count,
       finding, broker_count, share_total
FROM stretches WHERE finding IS NOT NULL
