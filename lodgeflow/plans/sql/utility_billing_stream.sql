-- Every reading priced against the room's previous reading by recorded time, with its bill.
WITH all_r AS (SELECT DISTINCT ON (reading_number) * FROM meter_readings
               WHERE electricity_units IS NOT NULL AND water_units IS NOT NULL ORDER BY reading_number),
prev AS (SELECT q.reading_number, x.reading_number AS prn, x.electricity_units AS pe, x.water_units AS pw
         FROM all_r q LEFT JOIN LATERAL (SELECT * FROM all_r p WHERE p.branch_number = q.branch_number
              AND p.room_number = q.room_number AND p.recorded_time < q.recorded_time
              ORDER BY p.recorded_time DESC, p.reading_number DESC LIMIT 1) x ON TRUE),
per AS (SELECT r.branch_number, r.room_number, p.start_time, p.end_time, p.billing_number
        FROM rentals r, unnest(r.periods) AS u(p)),
bill AS (SELECT DISTINCT ON (q.reading_number) q.reading_number, per.billing_number FROM all_r q JOIN per
         ON per.branch_number = q.branch_number AND per.room_number = q.room_number
         AND per.start_time <= q.recorded_time AND q.recorded_time <= per.end_time
         ORDER BY q.reading_number, per.start_time, per.billing_number)
SELECT q.reading_number, q.branch_number, q.room_number, q.recorded_time, prev.prn AS previous_reading_number,
       CAST(q.electricity_units - prev.pe AS INTEGER) AS electricity_delta,
       CAST(q.water_units - prev.pw AS INTEGER) AS water_delta,
       CAST((q.electricity_units - prev.pe) * 8.0000 + (q.water_units - prev.pw) * 22.0000 AS DECIMAL(38,4)) AS charge,
       bill.billing_number
FROM all_r q JOIN prev USING (reading_number) LEFT JOIN bill USING (reading_number)
WHERE prev.prn IS NOT NULL
