-- Distinct reserved rooms with the booker's name and the room label.
SELECT DISTINCT r.reservation_number, x.branch_number, x.room_number,
       r.booking_first_name || ' ' || coalesce(r.booking_middle_name || ' ', '') || r.booking_last_name AS booking_name,
       CAST(x.branch_number AS VARCHAR) || CAST(x.room_number AS VARCHAR) AS room_label
FROM reservations r, unnest(r.rooms) AS u(x)
