-- Distinct staff on shift by role for every branch, weekday and hour; each shift is tried against every hour.
WITH days AS (SELECT * FROM (VALUES ('MO', 0), ('TU', 1), ('WE', 2), ('TH', 3), ('FR', 4), ('SA', 5), ('SU', 6)) AS d(weekday, n)),
s AS (SELECT employee_num, branch_number, roles, n * 1440 + x.start_hour * 60 + x.start_minute AS starts,
             n * 1440 + x.start_hour * 60 + x.start_minute + x.length_hours * 60 AS ends
      FROM staff, unnest(shifts) AS u(x), days
      WHERE weekday = upper(trim(x.working_day)) AND x.start_hour BETWEEN 0 AND 23 AND x.start_minute BETWEEN 0 AND 59),
h AS (SELECT weekday, CAST(hour AS INTEGER) AS hour, n * 1440 + hour * 60 AS begins FROM days, range(24) AS r(hour)),
p AS (SELECT DISTINCT weekday, hour, employee_num, branch_number, coalesce(list_contains(roles, 'Manager'), false) AS m,
             coalesce(list_contains(roles, 'Accountant'), false) AS a, coalesce(list_contains(roles, 'Cleaning Personnel'), false) AS c
      FROM s, h WHERE ends > starts AND ((starts < begins + 60 AND ends > begins) OR (starts < begins + 10140 AND ends > begins + 10080)))
SELECT b.branch_number, h.weekday, h.hour, count(employee_num) AS on_shift, count(*) FILTER (WHERE m) AS managers,
       count(*) FILTER (WHERE a) AS accountants, count(*) FILTER (WHERE c) AS cleaners,
       count(*) FILTER (WHERE NOT (m OR a OR c)) AS security
FROM branches b CROSS JOIN h LEFT JOIN p ON p.branch_number = b.branch_number AND p.weekday = h.weekday AND p.hour = h.hour
GROUP BY ALL
