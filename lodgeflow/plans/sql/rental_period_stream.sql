-- First period, fee, billed customer and manager of every rental.
WITH r AS (SELECT *, upper(trim(rental_type)) AS kind,
                  upper(trim(rental_type)) = 'M' OR (upper(trim(rental_type)) = 'D' AND end_time IS NOT NULL) AS ok
           FROM rentals),
mgr AS (SELECT branch_number, min(employee_num) AS manager_num FROM staff
        WHERE list_contains(roles, 'Manager') GROUP BY ALL)
SELECT r.rental_number, r.start_time AS period_start,
       CASE WHEN NOT coalesce(ok, false) THEN NULL WHEN kind = 'M' THEN r.start_time + INTERVAL 30 DAY ELSE r.end_time END AS period_end,
       CAST(CASE WHEN NOT coalesce(ok, false) THEN NULL WHEN kind = 'M' THEN 6000
                 ELSE 500 * date_diff('day', CAST(r.start_time AS DATE), CAST(r.end_time AS DATE)) END AS DECIMAL(19,4)) AS fee,
       r.guests[1] AS customer_num, mgr.manager_num, coalesce(ok, false) AS accepted
FROM r LEFT JOIN mgr ON mgr.branch_number = r.branch_number
