-- Pairs of reservations that hold the same room for the same night.
WITH h AS (SELECT DISTINCT reservation_number, r.branch_number AS branch_number, r.room_number AS room_number, check_in_date AS ci, check_out_date AS co
           FROM reservations, unnest(rooms) AS u(r) WHERE check_out_date > check_in_date)
SELECT a.branch_number, a.room_number, a.reservation_number, b.reservation_number AS other_reservation,
       greatest(a.ci, b.ci) AS first_night, CAST(least(a.co, b.co) - greatest(a.ci, b.ci) AS INTEGER) AS nights
FROM h a JOIN h b ON a.branch_number = b.branch_number AND a.room_number = b.room_number
 AND a.reservation_number < b.reservation_number AND a.ci < b.co AND b.ci < a.co
