-- Per branch, the payee of the largest wage payment made by one of its managers.
WITH w AS (SELECT m.branch_number, p.wage.employee_num AS employee_num, p.amount
           FROM payments p JOIN staff m ON m.employee_num = p.wage.manager_num AND list_contains(m.roles, 'Manager')
           WHERE p.wage IS NOT NULL AND p.amount IS NOT NULL)
SELECT DISTINCT ON (w.branch_number) w.branch_number, w.employee_num, w.amount
FROM w JOIN branches b ON b.branch_number = w.branch_number
ORDER BY w.branch_number, w.amount DESC, w.employee_num
