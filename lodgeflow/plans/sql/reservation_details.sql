-- Per distinct reserved room of reservations with a known customer and manager.
WITH rr AS (SELECT DISTINCT r.reservation_number, x.branch_number, x.room_number
            FROM reservations r, unnest(r.rooms) AS u(x))
SELECT r.reservation_number, rr.branch_number, rr.room_number, r.check_in_date, r.check_out_date,
       r.proposed_price, r.proposed_deposit,
       r.booking_first_name || ' ' || coalesce(r.booking_middle_name || ' ', '') || r.booking_last_name AS booking_name,
       r.booking_contact, r.customer_num, g.first_name || ' ' || coalesce(g.middle_name || ' ', '') || g.last_name AS customer_name, r.manager_num, s.first_name || ' ' || coalesce(s.middle_name || ' ', '') || s.last_name AS manager_name
FROM reservations r JOIN rr ON rr.reservation_number = r.reservation_number
JOIN guests g ON g.customer_num = r.customer_num
JOIN staff s ON s.employee_num = r.manager_num
