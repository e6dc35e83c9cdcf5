-- Inspection rooms beside rental rooms.
SELECT i.inspection_number, i.branch_number, i.room_number, r.branch_number AS rental_branch, r.room_number AS rental_room,
       (i.branch_number IS NOT DISTINCT FROM r.branch_number AND i.room_number IS NOT DISTINCT FROM r.room_number) AS same
FROM inspections i LEFT JOIN rentals r ON r.rental_number = i.rental_number
