-- Every task's requester set to its lowest employee, with violations flagged.
SELECT k.t.maintenance_number AS maintenance_number, list_min(k.t.employees) AS requester_num,
       (list_min(k.t.employees) IS NULL OR NOT EXISTS (SELECT 1 FROM staff s WHERE s.employee_num = list_min(k.t.employees))) AS violation
FROM (SELECT i.inspection_number, d.damage_number, d.maintenance AS t FROM inspections i, unnest(i.damages) AS u(d) WHERE d.maintenance IS NOT NULL) k
