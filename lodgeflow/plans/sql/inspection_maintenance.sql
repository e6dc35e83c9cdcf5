-- Each inspection beside each damage's task and the rental's room.
WITH d AS (SELECT i.inspection_number, x AS dmg FROM inspections i, unnest(i.damages) AS u(x))
SELECT i.inspection_number, i.inspection_time, i.rental_number, r.branch_number AS rental_branch,
       r.room_number AS rental_room, d.dmg.damage_number AS damage_number,
       d.dmg.maintenance.maintenance_number AS maintenance_number,
       d.dmg.maintenance.status AS maintenance_status,
       d.dmg.maintenance.category AS maintenance_category,
       d.dmg.maintenance.created_time AS maintenance_created
FROM inspections i
LEFT JOIN d ON d.inspection_number = i.inspection_number
LEFT JOIN rentals r ON r.rental_number = i.rental_number
