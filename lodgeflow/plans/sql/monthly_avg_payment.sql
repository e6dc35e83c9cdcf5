-- Average amount billed to one bill in a month, per year, month and nationality.
WITH bm AS (SELECT b.billing_number, b.customer_num, year(l.line_time) AS year, month(l.line_time) AS month,
                   sum(l.amount) AS amount
            FROM bills b, unnest(b.lines) AS u(l) WHERE l.line_time IS NOT NULL
            GROUP BY ALL),
n AS (SELECT customer_num, lower(trim(nationality)) AS nationality FROM guests)
SELECT CAST(bm.year AS INTEGER) AS year, CAST(bm.month AS INTEGER) AS month, n.nationality,
       CAST(avg(bm.amount) AS DOUBLE) AS avg_billed, count(*) AS bill_months
FROM bm LEFT JOIN n ON n.customer_num = bm.customer_num
GROUP BY ALL
