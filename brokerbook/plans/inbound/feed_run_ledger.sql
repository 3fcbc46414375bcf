-- Every delivery with its feed, revision, lines and distinct records.
WITH lines AS (
    SELECT 'receipt_feed' AS source_table, batch, NULL::TIMESTAMP AS loaded_at, 'receipts' AS feed,
           list_value(*COLUMNS(* EXCLUDE (row_id))) AS record
    FROM receipt_feed
    UNION ALL
    SELECT 'policy_feed', batch, NULL,
           CASE WHEN contains(batch, 'MVCAR') THEN 'credit' WHEN contains(batch, 'MVFID') THEN 'surety'
                ELSE 'unknown' END,
           list_value(*COLUMNS(* EXCLUDE (row_id)))
    FROM policy_feed
    UNION ALL
    SELECT 'inbound_lines', batch, loaded_at,
           CASE WHEN contains(batch, 'COMRM') THEN 'service' WHEN starts_with(batch, 'BULK') THEN 'bulk'
                WHEN starts_with(batch, 'HOLDER') THEN 'holders' ELSE 'unknown' END,
           [raw_line]
    FROM inbound_lines
)
SELECT source_table, batch, (row_number() OVER (PARTITION BY source_table, batch ORDER BY loaded_at))::INT AS revision,
       feed, count(*) AS line_count, count(DISTINCT record) AS record_count
FROM lines
GROUP BY source_table, batch, loaded_at, feed
