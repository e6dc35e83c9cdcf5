-- The branch of every employee.
SELECT employee_num, branch_number FROM staff
