-- Tasks per stored category.
SELECT k.t.category AS category, count(*) AS tasks FROM (SELECT i.inspection_number, d.damage_number, d.maintenance AS t FROM inspections i, unnest(i.damages) AS u(d) WHERE d.maintenance IS NOT NULL) k GROUP BY ALL
