-- Transactions whose payment and bills do not add up.
WITH b AS (SELECT transaction_number, count(*) AS bills, sum(list_sum(list_transform(lines, lambda l: l.amount))) AS billed
           FROM bills WHERE transaction_number IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(b.transaction_number, p.transaction_number) AS transaction_number, coalesce(bills, 0) AS bills,
             coalesce(billed, 0) AS billed, p.amount AS paid, p.wage IS NOT NULL AS wage
      FROM b FULL JOIN payments p ON p.transaction_number = b.transaction_number)
SELECT transaction_number, bills, billed, paid, coalesce(paid, 0) - billed AS difference,
       CASE WHEN paid IS NULL THEN 'no payment' WHEN bills = 0 THEN 'no bill' WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM j WHERE NOT (bills = 0 AND wage) AND (paid IS NULL OR bills = 0 OR paid <> billed)
