-- Withdrawn quantity per supply.
SELECT coalesce(supply_number, returning_supply_number) AS supply_number, CAST(sum(quantity) AS BIGINT) AS withdrawn,
       count(*) AS withdrawals
FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number) WHERE upper(trim(entry_type)) = 'W' GROUP BY ALL
