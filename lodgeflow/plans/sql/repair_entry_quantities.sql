-- Quantities repaired in three ordered steps.
WITH s1 AS (SELECT *, CASE WHEN supply_number IS NULL THEN NULL ELSE quantity END AS q1 FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number)),
s2 AS (SELECT *, CASE WHEN supply_number IS NULL AND returning_supply_number IS NOT NULL THEN 5 ELSE q1 END AS q2 FROM s1)
SELECT entry_number, CAST(CASE WHEN upper(trim(entry_type)) = 'R' THEN q2 * 2 ELSE q2 END AS INTEGER) AS quantity FROM s2
