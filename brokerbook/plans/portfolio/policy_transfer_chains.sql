-- Each transferred policy's original policy, found by walking one link at a time.
WITH RECURSIVE links AS (
    SELECT policy_no::BIGINT AS policy, origin_policy_no::BIGINT AS origin
    FROM policy_feed
    WHERE contains(batch, 'MVCAR') AND origin_status IN ('FINALIZADO', 'CONFIRMADO')
      AND regexp_full_match(policy_no, '[0-9]{1,9}') AND regexp_full_match(origin_policy_no, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY policy ORDER BY batch DESC, row_id DESC) = 1
),
walks AS (
    SELECT policy, origin AS reached, [policy] AS visited FROM links
    UNION ALL
    SELECT w.policy, l.origin, list_append(w.visited, l.policy)
    FROM walks w JOIN links l ON l.policy = w.reached
    WHERE NOT list_contains(w.visited, l.policy)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT policy FROM links))
SELECT l.policy AS policy_no, l.origin AS origin_policy_no, e.reached AS root_policy_no,
       len(e.visited)::INT AS transfer_count, e.policy IS NULL AS looped
FROM links l LEFT JOIN ends e ON e.policy = l.policy
