-- Each branch with each manager and its lowest phone.
SELECT b.branch_number, b.branch_name, s.employee_num AS manager_num, s.first_name || ' ' || coalesce(s.middle_name || ' ', '') || s.last_name AS manager_name,
       list_min(b.phones) AS phone
FROM branches b JOIN staff s ON s.branch_number = b.branch_number AND list_contains(s.roles, 'Manager')
WHERE list_min(b.phones) IS NOT NULL
