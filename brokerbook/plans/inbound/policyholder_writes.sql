-- The policyholder lines that insert or overwrite a policy, found by merging one delivery at a time.
WITH RECURSIVE lines AS (
    SELECT batch, loaded_at, string_split(raw_line, ';') AS f, f[3] AS policy_no
    FROM inbound_lines
    WHERE starts_with(batch, 'HOLDER') AND len(f) = 12 AND f[3] <> ''
    QUALIFY row_number() OVER (PARTITION BY batch, loaded_at, f[3] ORDER BY row_id DESC) = 1
),
turns AS (SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY loaded_at, batch) AS turn FROM lines),
merged AS (
    SELECT policy_no, turn, f[5] AS stored_name, 0 AS overwrites, true AS writes FROM turns WHERE turn = 1
    UNION ALL
    SELECT policy_no, turn, if(differs, new_name, stored_name), overwrites + differs::INT, differs
    FROM (SELECT t.policy_no, t.turn, t.f[5] AS new_name, m.stored_name, m.overwrites,
                 m.stored_name <> '' AND t.f[5] <> '' AND t.f[5] <> m.stored_name AS differs
          FROM merged m JOIN turns t ON t.policy_no = m.policy_no AND t.turn = m.turn + 1)
)
SELECT t.policy_no, t.f, t.batch, t.loaded_at, m.overwrites FROM turns t JOIN merged m USING (policy_no, turn)
WHERE m.writes
