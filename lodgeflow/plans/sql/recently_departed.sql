-- Customers whose last stay ended in the four months to the reporting instant at the three lowest branches.
WITH rg AS (SELECT DISTINCT g AS customer_num, r.rental_number, r.branch_number,
                   list_max(list_transform(r.periods, lambda p: p.end_time)) AS last_end
            FROM rentals r, unnest(r.guests) AS u(g) WHERE g IS NOT NULL),
l AS (SELECT DISTINCT ON (customer_num) * FROM rg WHERE last_end IS NOT NULL ORDER BY customer_num, last_end DESC, rental_number),
br AS (SELECT DISTINCT branch_number FROM rentals ORDER BY branch_number LIMIT 3)
SELECT g.customer_num, g.first_name || ' ' || coalesce(g.middle_name || ' ', '') || g.last_name AS full_name, l.rental_number AS last_rental_number, l.last_end, l.branch_number
FROM l JOIN guests g ON g.customer_num = l.customer_num
WHERE l.branch_number IN (SELECT branch_number FROM br)
  AND l.last_end BETWEEN TIMESTAMP '2026-02-15 12:00:00' AND TIMESTAMP '2026-06-15 12:00:00'
ORDER BY l.last_end DESC, g.customer_num
