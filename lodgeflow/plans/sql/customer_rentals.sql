-- All rentals of every listed guest.
WITH rg AS (SELECT DISTINCT g AS customer_num, r.rental_number FROM rentals r, unnest(r.guests) AS u(g) WHERE g IS NOT NULL)
SELECT rg.customer_num, r.rental_number, r.rental_type, r.deposit, r.start_time, r.end_time,
       CAST((year(r.end_time) * 12 + month(r.end_time)) - (year(r.start_time) * 12 + month(r.start_time)) AS INTEGER) AS months,
       CAST(r.branch_number AS VARCHAR) || CAST(r.room_number AS VARCHAR) AS room_label
FROM rg JOIN rentals r ON r.rental_number = rg.rental_number
