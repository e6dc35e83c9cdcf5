-- Feedback by the branch of the guest's latest rental started by then.
WITH f AS (SELECT row_number() OVER () AS id, customer_num, x FROM (SELECT customer_num, unnest(feedback) AS x FROM guests)),
s AS (SELECT DISTINCT rental_number, branch_number, start_time, customer_num
      FROM (SELECT rental_number, branch_number, start_time, unnest(guests) AS customer_num FROM rentals)),
l AS (SELECT DISTINCT ON (f.id) f.id, f.x, s.branch_number
      FROM f LEFT JOIN s ON s.customer_num = f.customer_num AND s.start_time <= f.x.created_time
      ORDER BY f.id, s.start_time DESC, s.rental_number),
g AS (SELECT branch_number, count(*) AS feedback, avg(x.satisfaction) AS avg_satisfaction,
             count(*) FILTER (WHERE upper(trim(x.status)) = 'H') AS high_priority FROM l GROUP BY ALL),
b AS (SELECT branch_number FROM branches UNION SELECT branch_number FROM g),
r AS (SELECT branch_number, count(*) AS rentals FROM rentals GROUP BY ALL)
SELECT b.branch_number, coalesce(feedback, 0) AS feedback, avg_satisfaction, coalesce(high_priority, 0) AS high_priority,
       coalesce(rentals, 0) AS rentals, coalesce(feedback, 0) / nullif(coalesce(rentals, 0), 0) AS feedback_per_rental
FROM b LEFT JOIN g ON g.branch_number IS NOT DISTINCT FROM b.branch_number LEFT JOIN r ON r.branch_number = b.branch_number
