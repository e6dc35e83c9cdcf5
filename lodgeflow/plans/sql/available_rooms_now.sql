-- Rooms of the lowest branch that are free and unreserved at the reporting instant.
WITH rooms AS (SELECT b.branch_number, x.room_number, x.room_floor, x.room_size FROM branches b, unnest(b.rooms) AS u(x)
               WHERE b.branch_number = (SELECT min(branch_number) FROM branches))
SELECT m.room_number, CAST(m.branch_number AS VARCHAR) || CAST(m.room_number AS VARCHAR) AS room_label, m.room_floor, m.room_size
FROM rooms m
WHERE NOT EXISTS (SELECT 1 FROM rentals t WHERE t.branch_number = m.branch_number AND t.room_number = m.room_number
                  AND t.start_time <= TIMESTAMP '2026-06-15 12:00:00' AND TIMESTAMP '2026-06-15 12:00:00' <= t.end_time)
  AND NOT EXISTS (SELECT 1 FROM reservations v, unnest(v.rooms) AS u(y)
                  WHERE v.branch_number = m.branch_number AND y.room_number = m.room_number
                  AND CAST(v.check_in_date AS TIMESTAMP) <= TIMESTAMP '2026-06-15 12:00:00' AND TIMESTAMP '2026-06-15 12:00:00' <= CAST(v.check_out_date AS TIMESTAMP))
ORDER BY m.room_number
