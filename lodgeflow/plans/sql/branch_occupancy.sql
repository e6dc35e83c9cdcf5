-- Occupied room-nights (each room-night once) over available room-nights per branch and month.
WITH p AS (SELECT r.branch_number, r.room_number, CAST(x.start_time AS DATE) AS ds, CAST(x.end_time AS DATE) AS de
           FROM rentals r, unnest(r.periods) AS u(x)),
n AS (SELECT DISTINCT p.branch_number, p.room_number, CAST(g.d AS DATE) AS night
      FROM p, generate_series(CAST(p.ds AS TIMESTAMP), CAST(p.de AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
      WHERE p.de > p.ds),
o AS (SELECT branch_number, year(night) AS y, month(night) AS m, count(*) AS occupied_nights,
             day(last_day(min(night))) AS days FROM n GROUP BY ALL),
b AS (SELECT branch_number, CAST(len(rooms) AS BIGINT) AS rooms FROM branches)
SELECT o.branch_number, CAST(o.y AS INTEGER) AS year, CAST(o.m AS INTEGER) AS month, coalesce(b.rooms, 0) AS rooms,
       coalesce(b.rooms, 0) * o.days AS available_nights, o.occupied_nights,
       CASE WHEN b.rooms > 0 THEN o.occupied_nights / (b.rooms * o.days) END AS occupancy
FROM o LEFT JOIN b ON b.branch_number = o.branch_number
