-- A seeded 54 percent of distinct entries, rounded up, relabelled as withdrawals.
WITH e AS (SELECT entry_number, entry_type,
                  row_number() OVER (ORDER BY md5('42-' || CAST(entry_number AS VARCHAR)), entry_number) AS pos,
                  count(*) OVER () AS n
           FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number))
SELECT entry_number, CASE WHEN pos <= (n * 54 + 99) // 100 THEN 'W' ELSE entry_type END AS entry_type FROM e
