-- Per branch: rentals, guest rows, distinct guests, integer means over guest rows.
WITH gr AS (SELECT DISTINCT r.rental_number, g FROM rentals r, unnest(r.guests) AS u(g) WHERE g IS NOT NULL),
rr AS (SELECT r.branch_number, r.rental_number, date_diff('day', CAST(r.start_time AS DATE), CAST(r.end_time AS DATE)) AS days
       FROM rentals r),
rows_ AS (SELECT rr.branch_number, rr.rental_number, rr.days, gr.g,
                 count(*) OVER (PARTITION BY rr.rental_number) AS party
          FROM rr JOIN gr ON gr.rental_number = rr.rental_number)
SELECT b.branch_number, b.rentals, coalesce(x.guest_rows, 0) AS guest_rows,
       coalesce(x.distinct_guests, 0) AS distinct_guests, x.avg_days, x.avg_party
FROM (SELECT branch_number, count(*) AS rentals FROM rr GROUP BY branch_number) b
LEFT JOIN (SELECT branch_number, count(*) AS guest_rows, count(DISTINCT g) AS distinct_guests,
                  CAST(sum(days) // nullif(count(days), 0) AS BIGINT) AS avg_days,
                  CAST(sum(party) // nullif(count(party), 0) AS BIGINT) AS avg_party
           FROM rows_ GROUP BY branch_number) x ON x.branch_number = b.branch_number
