-- Rows breaking the unique, referential and not-null rules.
SELECT 'branch_name_unique' AS rule, branch_name AS key_value, count(*) AS rows FROM branches GROUP BY branch_name HAVING count(*) > 1
UNION ALL
SELECT 'bill_line_unique', CAST(b.billing_number AS VARCHAR) || ':' || CAST(l.line_number AS VARCHAR), count(*)
FROM bills b, unnest(b.lines) AS u(l) GROUP BY b.billing_number, l.line_number HAVING count(*) > 1
UNION ALL
SELECT 'entry_unique', CAST(entry_number AS VARCHAR), count(*) FROM stock_entries GROUP BY entry_number HAVING count(*) > 1
UNION ALL
SELECT 'booker_exists', CAST(rental_number AS VARCHAR), 1 FROM rentals r
WHERE NOT EXISTS (SELECT 1 FROM guests g WHERE g.customer_num = r.booker_num)
UNION ALL
SELECT 'payment_exists', CAST(billing_number AS VARCHAR), 1 FROM bills b
WHERE b.transaction_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_number = b.transaction_number)
UNION ALL
SELECT DISTINCT 'requester_filled', CAST(k.t.maintenance_number AS VARCHAR), 1 FROM (SELECT i.inspection_number, d.damage_number, d.maintenance AS t FROM inspections i, unnest(i.damages) AS u(d) WHERE d.maintenance IS NOT NULL) k WHERE k.t.requester_num IS NULL
