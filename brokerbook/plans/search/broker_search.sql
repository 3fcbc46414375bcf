-- The brokers that each saved text finds for each kind of user.
WITH labelled AS (
    SELECT *, broker || '-' || subkey || ' ' || tax_id || ' ' || coalesce(first_name, '') || ' ' || surname AS label,
           unnest(['correduría', '-0001']) AS search_text
    FROM brokers
),
found AS (
    SELECT *, unnest(['central', 'spain', 'territory', 'manager']) AS user_scope
    FROM labelled
    WHERE contains(lower(label), search_text)
)
SELECT search_text, user_scope, position_id, label,
       row_number() OVER (PARTITION BY search_text, user_scope ORDER BY label, position_id) AS result_no
FROM found
WHERE CASE user_scope
    WHEN 'central' THEN territory IS NOT NULL
    WHEN 'spain' THEN
        territory IN ('DT CENTRO', 'DT NORTE', 'DT SUR', 'DT CATALUÑA-BALEARES', 'DT LEVANTE', 'DT NOROESTE')
    WHEN 'territory' THEN territory = 'DT CENTRO'
    ELSE territory = 'DT CENTRO' AND upper(manager) = 'VELZU TORMEL'
END
