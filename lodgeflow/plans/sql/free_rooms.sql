-- Rooms with no rental or reservation overlapping the three months from the window start.
WITH rooms AS (SELECT b.branch_number, x.room_number, x.room_floor, x.room_size FROM branches b, unnest(b.rooms) AS u(x))
SELECT m.branch_number, m.room_number, CAST(m.branch_number AS VARCHAR) || CAST(m.room_number AS VARCHAR) AS room_label, m.room_floor, m.room_size
FROM rooms m
WHERE NOT EXISTS (SELECT 1 FROM rentals t WHERE t.branch_number = m.branch_number AND t.room_number = m.room_number
                  AND t.start_time <= TIMESTAMP '2026-09-15 12:00:00' AND t.end_time >= TIMESTAMP '2026-06-15 12:00:00')
  AND NOT EXISTS (SELECT 1 FROM reservations v, unnest(v.rooms) AS u(y)
                  WHERE v.branch_number = m.branch_number AND y.room_number = m.room_number
                  AND CAST(v.check_in_date AS TIMESTAMP) <= TIMESTAMP '2026-09-15 12:00:00'
                  AND CAST(v.check_out_date AS TIMESTAMP) >= TIMESTAMP '2026-06-15 12:00:00')
ORDER BY room_label DESC
