-- Meter use per room and month, each stretch between two readings spread evenly over its time.
WITH r AS (
    SELECT DISTINCT ON (reading_number) * FROM meter_readings WHERE electricity_units IS NOT NULL AND water_units IS NOT NULL
), pairs AS (
    SELECT branch_number, room_number, recorded_time AS t1, coalesce(lag(recorded_time) OVER w, recorded_time) AS t0,
           coalesce(electricity_units - lag(electricity_units) OVER w, 0) AS e, coalesce(water_units - lag(water_units) OVER w, 0) AS u
    FROM r WINDOW w AS (PARTITION BY branch_number, room_number ORDER BY recorded_time, reading_number)
), spread AS (
    SELECT *, unnest(generate_series(date_trunc('month', t0)::TIMESTAMP, date_trunc('month', t1)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM pairs
), shares AS (
    SELECT *, CASE WHEN t0 = t1 THEN 1.0
                   ELSE (epoch_us(least(t1, m + INTERVAL 1 MONTH)) - epoch_us(greatest(t0, m)))::DOUBLE / (epoch_us(t1) - epoch_us(t0)) END AS share
    FROM spread
)
SELECT branch_number, room_number, year(m)::INTEGER AS year, month(m)::INTEGER AS month, sum(e * share) AS electricity, sum(u * share) AS water
FROM shares GROUP BY ALL
