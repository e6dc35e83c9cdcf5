-- Each branch's accountants, null when it has none.
SELECT b.branch_number, s.employee_num AS accountant_num
FROM branches b LEFT JOIN staff s ON s.branch_number = b.branch_number AND list_contains(s.roles, 'Accountant')
