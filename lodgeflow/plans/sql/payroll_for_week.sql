-- Wage payments of the lowest branch's staff in week 10 of 2025.
SELECT s.employee_num, s.branch_number, s.first_name || ' ' || coalesce(s.middle_name || ' ', '') || s.last_name AS full_name, s.daily_wage, p.transaction_number, p.amount, p.paid_time
FROM payments p JOIN staff s ON s.employee_num = p.wage.employee_num
WHERE p.wage IS NOT NULL AND s.branch_number = (SELECT min(branch_number) FROM staff)
  AND year(p.paid_time) = 2025 AND CAST((dayofyear(p.paid_time) + dayofweek(date_trunc('year', p.paid_time)) - 1) // 7 + 1 AS INTEGER) = 10
