-- Per branch and supply: entries, quantity moved, on-hand, supply attributes.
WITH e AS (SELECT branch_number, coalesce(supply_number, returning_supply_number) AS supply,
                  upper(trim(entry_type)) AS kind, quantity FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number))
SELECT e.branch_number, e.supply AS supply_number, count(*) AS entries,
       CAST(sum(e.quantity) AS BIGINT) AS quantity_moved,
       CAST(coalesce(sum(CASE WHEN kind = 'R' THEN quantity END), 0)
          + coalesce(sum(CASE WHEN kind = 'P' THEN quantity END), 0)
          - coalesce(sum(CASE WHEN kind = 'W' THEN quantity END), 0) AS BIGINT) AS on_hand,
       s.supply_name, s.supply_type, s.unit_price, s.supply_category, s.return_window_minutes
FROM e LEFT JOIN supplies s ON s.supply_number = e.supply
WHERE e.supply IS NOT NULL
GROUP BY e.branch_number, e.supply, s.supply_name, s.supply_type, s.unit_price, s.supply_category,
         s.return_window_minutes
