-- First period, fee, bill number, customer and manager of every rental.
WITH r AS (SELECT *, upper(trim(rental_type)) AS kind FROM rentals),
ok AS (SELECT rental_number, row_number() OVER (ORDER BY rental_number) AS pos FROM r
       WHERE kind = 'M' OR (kind = 'D' AND end_time IS NOT NULL)),
mgr AS (SELECT branch_number, min(employee_num) AS manager_num FROM staff WHERE list_contains(roles, 'Manager') GROUP BY ALL)
SELECT r.rental_number, r.start_time AS period_start,
       CASE WHEN ok.pos IS NULL THEN NULL WHEN kind = 'M' THEN r.start_time + INTERVAL 30 DAY ELSE r.end_time END AS period_end,
       CAST(CASE WHEN ok.pos IS NULL THEN NULL WHEN kind = 'M' THEN 6000
                 ELSE 500 * date_diff('day', CAST(r.start_time AS DATE), CAST(r.end_time AS DATE)) END AS DECIMAL(19,4)) AS fee,
       CASE WHEN ok.pos IS NOT NULL THEN (SELECT coalesce(max(billing_number), 0) FROM bills) + ok.pos END AS billing_number,
       r.guests[1] AS customer_num, mgr.manager_num, ok.pos IS NOT NULL AS accepted
FROM r LEFT JOIN ok ON ok.rental_number = r.rental_number LEFT JOIN mgr ON mgr.branch_number = r.branch_number
