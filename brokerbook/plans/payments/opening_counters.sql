-- The first complete counter of each broker, entity and year.
-- Uses: named_brokers
SELECT position_name, entry.*
FROM (SELECT position_name, unnest(invoice_counters) AS entry, generate_subscripts(invoice_counters, 1) AS place
      FROM named_brokers)
WHERE entry.entity IS NOT NULL AND entry.fiscal_year IS NOT NULL AND entry.entity_digit IS NOT NULL
  AND entry.last_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY position_name, entry.entity, entry.fiscal_year ORDER BY place) = 1
