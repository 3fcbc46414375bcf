-- One row per entry of every broker's plan list.
SELECT * EXCLUDE (entry), entry.*
FROM (SELECT position_id, position_name, business_unit, territory, manager, unnest(plans) AS entry,
             generate_subscripts(plans, 1) AS place
      FROM brokers)
