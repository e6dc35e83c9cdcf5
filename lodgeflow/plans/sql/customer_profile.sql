-- Per customer: demographics, first/last/ongoing rental, latest passport and its latest visa.
WITH rg AS (SELECT DISTINCT g AS customer_num, r.rental_number, r.branch_number, r.start_time, r.end_time,
                   list_max(list_transform(r.periods, lambda p: p.end_time)) AS last_end
            FROM rentals r, unnest(r.guests) AS u(g) WHERE g IS NOT NULL),
first_r AS (SELECT DISTINCT ON (customer_num) customer_num, rental_number, branch_number FROM rg
            ORDER BY customer_num, rental_number),
last_r AS (SELECT DISTINCT ON (customer_num) customer_num, rental_number, branch_number, last_end FROM rg
           WHERE last_end IS NOT NULL ORDER BY customer_num, last_end DESC, rental_number),
ongoing AS (SELECT DISTINCT ON (customer_num) customer_num, rental_number, branch_number FROM rg
            WHERE start_time <= TIMESTAMP '2026-06-15 12:00:00' AND TIMESTAMP '2026-06-15 12:00:00' <= end_time ORDER BY customer_num, rental_number),
pp AS (SELECT DISTINCT ON (g.customer_num) g.customer_num, p.passport_number, p.expiration_date, p.visas
       FROM guests g, unnest(g.passports) AS u(p)
       ORDER BY g.customer_num, p.expiration_date DESC NULLS LAST, p.passport_number NULLS LAST),
vv AS (SELECT DISTINCT ON (pp.customer_num) pp.customer_num, v.visa_number, v.arrival_date
       FROM pp, unnest(pp.visas) AS u(v)
       ORDER BY pp.customer_num, v.arrival_date DESC NULLS LAST, v.visa_number NULLS LAST)
SELECT g.customer_num, g.first_name || ' ' || coalesce(g.middle_name || ' ', '') || g.last_name AS full_name, g.gender, CAST(2026 - year(g.birth_date) - CASE WHEN 615 < month(g.birth_date) * 100 + day(g.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age, g.nationality,
       f.rental_number AS first_rental_number, f.branch_number AS first_rental_branch,
       l.rental_number AS last_rental_number, l.last_end AS last_rental_end, l.branch_number AS last_rental_branch,
       o.rental_number AS ongoing_rental_number, o.branch_number AS ongoing_rental_branch,
       pp.passport_number, pp.expiration_date AS passport_expiration, vv.visa_number, vv.arrival_date AS visa_arrival
FROM guests g
LEFT JOIN first_r f ON f.customer_num = g.customer_num
LEFT JOIN last_r l ON l.customer_num = g.customer_num
LEFT JOIN ongoing o ON o.customer_num = g.customer_num
LEFT JOIN pp ON pp.customer_num = g.customer_num
LEFT JOIN vv ON vv.customer_num = g.customer_num
