-- At most three lowest distinct phones per employee.
SELECT employee_num, phone FROM (
  SELECT employee_num, phone, row_number() OVER (PARTITION BY employee_num ORDER BY phone) AS rn
  FROM (SELECT DISTINCT s.employee_num, p AS phone FROM staff s, unnest(s.phones) AS u(p) WHERE p IS NOT NULL))
WHERE rn <= 3
