-- Everyone holding the Cleaning Personnel role.
SELECT employee_num, first_name, middle_name, last_name, birth_date, gender, daily_wage,
       citizen_id, email, branch_number
FROM staff WHERE list_contains(roles, 'Cleaning Personnel')
