-- Customers whose last period ended in the six months to the window end.
WITH rg AS (SELECT DISTINCT g AS customer_num, r.rental_number, r.start_time, r.end_time, len(r.periods) AS np,
                   list_max(list_transform(r.periods, lambda p: p.end_time)) AS last_end
            FROM rentals r, unnest(r.guests) AS u(g) WHERE g IS NOT NULL),
c AS (SELECT customer_num, max(last_end) AS last_end FROM rg GROUP BY customer_num),
o AS (SELECT DISTINCT customer_num, rental_number FROM rg
      WHERE np > 0 AND start_time <= TIMESTAMP '2026-06-15 12:00:00' AND end_time >= TIMESTAMP '2025-12-15 12:00:00')
SELECT c.customer_num, CAST(date_diff('day', CAST(c.last_end AS DATE), DATE '2026-06-15') AS INTEGER) AS days_since,
       array_to_string(list_sort(list(o.rental_number)), ';') AS rentals,
       count(*) AS rental_count
FROM c JOIN o ON o.customer_num = c.customer_num
WHERE c.last_end BETWEEN TIMESTAMP '2025-12-15 12:00:00' AND TIMESTAMP '2026-06-15 12:00:00'
GROUP BY c.customer_num, c.last_end
