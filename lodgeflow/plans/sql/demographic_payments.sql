-- Per nationality: customer counts, average age, bill amounts.
WITH b AS (SELECT b.customer_num, (SELECT sum(l.amount) FROM (SELECT unnest(b.lines) AS l)) AS amount
           FROM bills b),
g AS (SELECT customer_num, lower(trim(nationality)) AS nationality, upper(trim(gender)) AS gender,
             CAST(2026 - year(birth_date) - CASE WHEN 615 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age FROM guests),
c AS (SELECT nationality, count(*) AS customers, count(*) FILTER (WHERE gender = 'M') AS male_customers,
             count(*) FILTER (WHERE gender = 'F') AS female_customers, avg(age) AS avg_age
      FROM g GROUP BY nationality),
p AS (SELECT g.nationality, avg(b.amount) AS avg_bill, sum(b.amount) AS total_billed
      FROM b JOIN g ON g.customer_num = b.customer_num GROUP BY g.nationality)
SELECT c.nationality, c.customers, c.male_customers, c.female_customers, c.avg_age,
       CAST(p.avg_bill AS DOUBLE) AS avg_bill, CAST(p.total_billed AS DECIMAL(29,4)) AS total_billed
FROM c LEFT JOIN p ON p.nationality IS NOT DISTINCT FROM c.nationality
