-- Damages, fees billed for them and open tasks per maintenance category and month.
WITH d AS (SELECT lower(trim(x.maintenance.category)) AS category, CAST(year(inspection_time) AS INTEGER) AS year,
                  CAST(month(inspection_time) AS INTEGER) AS month, x.billing_number AS bill, x.line_number AS line, x.maintenance AS task
           FROM inspections, unnest(damages) AS u(x)),
f AS (SELECT category, year, month, sum(l.amount) AS fees
      FROM (SELECT DISTINCT category, year, month, bill, line FROM d) n
      JOIN (SELECT billing_number, unnest(lines) AS l FROM bills) b ON b.billing_number = n.bill AND b.l.line_number = n.line GROUP BY ALL)
SELECT d.category, d.year, d.month, count(*) AS damages, CAST(coalesce(any_value(f.fees), 0) AS DECIMAL(29,4)) AS fees_billed,
       count(DISTINCT task.maintenance_number) FILTER (WHERE lower(trim(task.status)) IN ('not started', 'in progress')) AS open_tasks
FROM d LEFT JOIN f ON f.category IS NOT DISTINCT FROM d.category AND f.year = d.year AND f.month = d.month
GROUP BY d.category, d.year, d.month
