-- Unweighted mean over months of the monthly mean per bill, 2022 to 2025.
WITH bm AS (SELECT b.billing_number, b.customer_num, year(l.line_time) AS year, month(l.line_time) AS month,
                   sum(l.amount) AS amount
            FROM bills b, unnest(b.lines) AS u(l) WHERE l.line_time IS NOT NULL
            GROUP BY ALL),
n AS (SELECT customer_num, lower(trim(nationality)) AS nationality FROM guests),
m AS (SELECT bm.year, bm.month, n.nationality, avg(bm.amount) AS av
      FROM bm LEFT JOIN n ON n.customer_num = bm.customer_num
      WHERE bm.year BETWEEN 2022 AND 2025 GROUP BY ALL)
SELECT nationality, avg(CAST(av AS DOUBLE)) AS avg_of_avg, count(*) AS months FROM m GROUP BY nationality
