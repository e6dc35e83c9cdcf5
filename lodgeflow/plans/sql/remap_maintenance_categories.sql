-- Stray categories mapped onto the standard ones.
SELECT k.t.maintenance_number AS maintenance_number,
       CASE WHEN k.t.category IN ('misc', 'TBD', 'General', 'N/A', 'repairing') THEN 'Repairing'
            WHEN k.t.category = 'Replacing parts ' THEN 'Replacing Parts' ELSE k.t.category END AS category
FROM (SELECT i.inspection_number, d.damage_number, d.maintenance AS t FROM inspections i, unnest(i.damages) AS u(d) WHERE d.maintenance IS NOT NULL) k
