-- Every wage payment with the paid employee.
SELECT s.employee_num, s.branch_number, s.first_name || ' ' || coalesce(s.middle_name || ' ', '') || s.last_name AS full_name, s.daily_wage,
       p.transaction_number, p.amount, p.paid_time
FROM payments p JOIN staff s ON s.employee_num = p.wage.employee_num
WHERE p.wage IS NOT NULL
