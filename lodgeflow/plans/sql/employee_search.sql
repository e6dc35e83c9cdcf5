-- Employees whose first name matches '%a%' (case ignored) in the lowest branch.
SELECT s.employee_num, s.first_name || ' ' || coalesce(s.middle_name || ' ', '') || s.last_name AS full_name, CAST(2026 - year(s.birth_date) - CASE WHEN 615 < month(s.birth_date) * 100 + day(s.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age, s.branch_number,
       CASE WHEN list_contains(s.roles, 'Manager') THEN 'Manager'
            WHEN list_contains(s.roles, 'Accountant') THEN 'Accountant'
            WHEN list_contains(s.roles, 'Cleaning Personnel') THEN 'Cleaning Personnel'
            ELSE 'Security' END AS position
FROM staff s
WHERE s.first_name ILIKE '%a%' AND s.branch_number = (SELECT min(branch_number) FROM staff)
