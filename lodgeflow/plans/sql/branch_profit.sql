-- Income, wages, supply purchases and net result per branch and month.
WITH i AS (SELECT r.branch_number, p.paid_time AS paid, p.amount AS income, 0 AS wages, 0 AS purchases
           FROM payments p
           JOIN (SELECT DISTINCT ON (transaction_number) transaction_number, rental_number FROM bills
                 WHERE transaction_number IS NOT NULL ORDER BY transaction_number, billing_number) b USING (transaction_number)
           LEFT JOIN rentals r ON r.rental_number = b.rental_number WHERE p.wage IS NULL),
w AS (SELECT s.branch_number, p.paid_time, 0, p.amount, 0 FROM payments p LEFT JOIN staff s ON s.employee_num = p.wage.employee_num
      WHERE p.wage IS NOT NULL),
b AS (SELECT e.branch_number, e.overseen_time, 0, 0, e.quantity * s.unit_price
      FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries) e
      JOIN supplies s ON s.supply_number = coalesce(e.supply_number, e.returning_supply_number)
      WHERE upper(trim(e.entry_type)) = 'P' AND e.quantity IS NOT NULL),
f AS (SELECT * FROM i UNION ALL SELECT * FROM w UNION ALL SELECT * FROM b)
SELECT branch_number, CAST(year(paid) AS INTEGER) AS year, CAST(month(paid) AS INTEGER) AS month, sum(income) AS income,
       sum(wages) AS wages, sum(purchases) AS purchases, sum(income) - sum(wages) - sum(purchases) AS net
FROM f GROUP BY 1, 2, 3
