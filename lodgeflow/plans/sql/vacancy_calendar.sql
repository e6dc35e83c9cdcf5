-- Stretches of free nights of every room over 365 nights, found by looking at every night.
WITH rooms AS (
    SELECT DISTINCT b.branch_number, r.room_number FROM branches b, unnest(b.rooms) AS u(r)
), nights AS (
    SELECT DATE '2026-06-15' + i::INTEGER AS night FROM range(365) AS t(i)
), stays AS (
    SELECT r.branch_number, r.room_number, p.start_time::DATE AS s, p.end_time::DATE AS e FROM rentals r, unnest(r.periods) AS u(p)
    UNION ALL
    SELECT m.branch_number, m.room_number, check_in_date, check_out_date FROM reservations, unnest(rooms) AS u(m)
), taken AS (
    SELECT DISTINCT branch_number, room_number, night FROM stays JOIN nights ON night >= s AND night < e
), free AS (
    SELECT branch_number, room_number, night,
           night - row_number() OVER (PARTITION BY branch_number, room_number ORDER BY night)::INTEGER AS stretch
    FROM (SELECT * FROM rooms, nights) AS a ANTI JOIN taken USING (branch_number, room_number, night)
)
SELECT branch_number, room_number, min(night)::DATE AS free_from, (max(night) + 1)::DATE AS free_until, count(*)::INTEGER AS free_nights
FROM free GROUP BY branch_number, room_number, stretch
