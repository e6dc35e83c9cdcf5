-- Guests as they are once those last seen three years ago have been erased.
WITH ends AS (
    SELECT unnest(list_append(guests, booker_num)) AS customer_num, list_max(list_transform(periods, lambda p: p.end_time))::DATE AS seen FROM rentals
    UNION ALL
    SELECT customer_num, check_out_date FROM reservations
), seen AS (
    SELECT customer_num, max(seen) AS last_seen FROM ends GROUP BY customer_num
), marked AS (
    SELECT g.*, s.last_seen, coalesce(s.last_seen < DATE '2023-06-15', false) AS erased FROM guests g LEFT JOIN seen s USING (customer_num)
)
SELECT customer_num, last_seen, erased, CASE WHEN NOT erased THEN first_name END AS first_name, CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN birth_date END AS birth_date, CASE WHEN NOT erased THEN citizen_id END AS citizen_id,
       CASE WHEN NOT erased THEN email END AS email, CASE WHEN erased THEN [] ELSE phones END AS phones, nationality,
       CASE WHEN erased THEN (SELECT count(*) FROM reservations r WHERE r.customer_num = marked.customer_num) ELSE 0 END AS reservations_cleared
FROM marked
