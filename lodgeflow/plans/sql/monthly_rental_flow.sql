-- Rentals started, ended and net per month.
WITH s AS (SELECT year(start_time) AS y, month(start_time) AS m, count(*) AS n FROM rentals GROUP BY ALL),
e AS (SELECT year(end_time) AS y, month(end_time) AS m, count(*) AS n FROM rentals
      WHERE end_time IS NOT NULL GROUP BY ALL)
SELECT CAST(coalesce(s.y, e.y) AS INTEGER) AS year, CAST(coalesce(s.m, e.m) AS INTEGER) AS month,
       coalesce(s.n, 0) AS started, coalesce(e.n, 0) AS ended, coalesce(s.n, 0) - coalesce(e.n, 0) AS net
FROM s FULL JOIN e ON s.y = e.y AND s.m = e.m
