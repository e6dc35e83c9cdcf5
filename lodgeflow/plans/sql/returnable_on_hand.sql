-- On-hand of every returnable supply at every branch, entries filed under returning_supply_number.
WITH e AS (SELECT branch_number, returning_supply_number AS supply_number, upper(trim(entry_type)) AS kind, quantity
           FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number) WHERE returning_supply_number IS NOT NULL),
m AS (SELECT branch_number, supply_number,
             coalesce(sum(quantity) FILTER (WHERE kind = 'R'), 0) + coalesce(sum(quantity) FILTER (WHERE kind = 'P'), 0)
             - coalesce(sum(quantity) FILTER (WHERE kind = 'W'), 0) AS on_hand
      FROM e GROUP BY ALL)
SELECT b.branch_number, s.supply_number, CAST(coalesce(m.on_hand, 0) AS BIGINT) AS on_hand
FROM branches b CROSS JOIN (SELECT supply_number FROM supplies WHERE upper(trim(supply_type)) = 'R') s
LEFT JOIN m ON m.branch_number = b.branch_number AND m.supply_number = s.supply_number
