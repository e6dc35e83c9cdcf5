-- Per branch and supply: counted ledger entries (copies once) and the on-hand quantity.
WITH e AS (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number),
c AS (SELECT branch_number, coalesce(supply_number, returning_supply_number) AS supply_number,
             upper(trim(entry_type)) AS kind, quantity, overseen_time
      FROM e WHERE coalesce(supply_number, returning_supply_number) IS NOT NULL AND quantity IS NOT NULL
        AND upper(trim(entry_type)) IN ('P', 'R', 'W')),
s AS (SELECT branch_number, supply_number, count(*) AS entries,
             CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'P'), 0) AS BIGINT) AS received,
             CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'R'), 0) AS BIGINT) AS returned,
             CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'W'), 0) AS BIGINT) AS withdrawn,
             max(overseen_time) AS last_entry_time
      FROM c GROUP BY ALL)
SELECT branch_number, supply_number, entries, received, returned, withdrawn,
       received + returned - withdrawn AS on_hand, last_entry_time
FROM s
