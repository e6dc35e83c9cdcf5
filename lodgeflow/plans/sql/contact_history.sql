-- When each booking contact of a customer was valid.
WITH said AS (
    SELECT customer_num, created_time, arg_max(trim(booking_contact), reservation_number) AS contact, max(reservation_number) AS reservation_number
    FROM reservations WHERE customer_num IS NOT NULL GROUP BY customer_num, created_time
), changes AS (
    SELECT *, lag(contact) OVER w AS before, row_number() OVER w AS n FROM said WINDOW w AS (PARTITION BY customer_num ORDER BY created_time)
)
SELECT customer_num, contact AS booking_contact, created_time AS valid_from,
       lead(created_time) OVER (PARTITION BY customer_num ORDER BY created_time) AS valid_to, reservation_number
FROM changes WHERE n = 1 OR contact IS DISTINCT FROM before
