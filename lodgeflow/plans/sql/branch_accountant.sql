-- Lowest-numbered accountant per branch, with a reason when there is none.
SELECT b.branch_number, a.accountant_num,
       CASE WHEN a.accountant_num IS NULL THEN 'no accountant' END AS reason
FROM branches b
LEFT JOIN (SELECT branch_number, min(employee_num) AS accountant_num FROM staff
           WHERE list_contains(roles, 'Accountant') GROUP BY branch_number) a
  ON a.branch_number = b.branch_number
