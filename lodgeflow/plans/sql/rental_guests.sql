-- Guests of every rental with contact details.
WITH rg AS (SELECT DISTINCT r.rental_number, g AS customer_num FROM rentals r, unnest(r.guests) AS u(g)
            WHERE g IS NOT NULL)
SELECT rg.rental_number, g.customer_num, g.first_name || ' ' || coalesce(g.middle_name || ' ', '') || g.last_name AS full_name, CAST(2026 - year(g.birth_date) - CASE WHEN 615 < month(g.birth_date) * 100 + day(g.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age, g.profession,
       g.nationality, g.email,
       CASE WHEN len(list_filter(g.phones, lambda p: p IS NOT NULL)) > 0
            THEN array_to_string(list_sort(list_distinct(g.phones)), ';') END AS phones
FROM rg JOIN guests g ON g.customer_num = rg.customer_num
