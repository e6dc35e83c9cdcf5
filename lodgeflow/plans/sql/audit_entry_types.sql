-- Distinct entries per stored entry type.
SELECT entry_type, count(*) AS entries FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number) GROUP BY entry_type
