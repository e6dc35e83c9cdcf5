-- Inspection rooms taken from their rentals.
SELECT i.inspection_number, r.branch_number, r.room_number
FROM inspections i LEFT JOIN rentals r ON r.rental_number = i.rental_number
