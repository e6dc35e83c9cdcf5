-- Returnable supplies of which a branch that withdraws them holds fewer than 20.
WITH e AS (SELECT branch_number, coalesce(supply_number, returning_supply_number) AS supply_number, quantity, overseen_time,
                  upper(trim(entry_type)) AS kind
           FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries)),
s AS (SELECT branch_number, supply_number, sum(CASE kind WHEN 'W' THEN -quantity ELSE quantity END) AS on_hand,
             max(overseen_time) FILTER (WHERE kind = 'W') AS last_withdrawal, count(*) FILTER (WHERE kind = 'W') AS withdrawals
      FROM e WHERE kind IN ('P', 'R', 'W') AND quantity IS NOT NULL AND supply_number IS NOT NULL GROUP BY ALL)
SELECT s.branch_number, s.supply_number, c.supply_name, CAST(on_hand AS BIGINT) AS on_hand,
       CAST(20 - on_hand AS BIGINT) AS shortfall, last_withdrawal
FROM s JOIN supplies c ON c.supply_number = s.supply_number
WHERE withdrawals > 0 AND on_hand < 20 AND upper(trim(c.supply_type)) = 'R'
