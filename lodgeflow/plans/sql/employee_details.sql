-- Per employee: identity, age, branch, position, daily wage and integer mean shift length.
SELECT s.employee_num, s.citizen_id, s.first_name || ' ' || coalesce(s.middle_name || ' ', '') || s.last_name AS full_name, s.gender, CAST(2026 - year(s.birth_date) - CASE WHEN 615 < month(s.birth_date) * 100 + day(s.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age,
       s.branch_number, CASE WHEN list_contains(s.roles, 'Manager') THEN 'Manager'
            WHEN list_contains(s.roles, 'Accountant') THEN 'Accountant'
            WHEN list_contains(s.roles, 'Cleaning Personnel') THEN 'Cleaning Personnel'
            ELSE 'Security' END AS position, s.daily_wage,
       (SELECT CAST(sum(x.length_hours) // nullif(count(x.length_hours), 0) AS INTEGER)
          FROM (SELECT unnest(s.shifts) AS x)) AS avg_shift_hours
FROM staff s
