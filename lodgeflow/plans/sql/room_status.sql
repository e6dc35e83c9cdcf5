-- Every room with occupancy and reservation state at the reporting instant.
WITH rooms AS (SELECT b.branch_number, b.branch_name, b.province, x.room_number, x.room_floor, x.room_size
               FROM branches b, unnest(b.rooms) AS u(x))
SELECT r.branch_number, r.branch_name, r.province, r.room_number,
       CAST(r.branch_number AS VARCHAR) || CAST(r.room_number AS VARCHAR) AS room_label,
       r.room_floor, r.room_size,
       CASE WHEN EXISTS (SELECT 1 FROM rentals t WHERE t.branch_number = r.branch_number
                         AND t.room_number = r.room_number AND t.start_time <= TIMESTAMP '2026-06-15 12:00:00'
                         AND TIMESTAMP '2026-06-15 12:00:00' <= t.end_time) THEN 'Occupied' ELSE 'Free' END AS occupancy,
       CASE WHEN EXISTS (SELECT 1 FROM reservations v, unnest(v.rooms) AS u(y)
                         WHERE v.branch_number = r.branch_number AND y.room_number = r.room_number
                         AND CAST(v.check_in_date AS TIMESTAMP) <= TIMESTAMP '2026-06-15 12:00:00'
                         AND TIMESTAMP '2026-06-15 12:00:00' <= CAST(v.check_out_date AS TIMESTAMP))
            THEN 'Reserved' ELSE 'Not Reserved' END AS reservation
FROM rooms r
