-- Withdrawn quantity per branch, supply, year and Sunday-start week.
SELECT branch_number, coalesce(supply_number, returning_supply_number) AS supply_number,
       CAST(year(overseen_time) AS INTEGER) AS year, CAST((dayofyear(overseen_time) + dayofweek(date_trunc('year', overseen_time)) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(sum(quantity) AS BIGINT) AS withdrawn, count(*) AS withdrawals
FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number)
WHERE upper(trim(entry_type)) = 'W' AND quantity IS NOT NULL
  AND coalesce(supply_number, returning_supply_number) IS NOT NULL
GROUP BY ALL
