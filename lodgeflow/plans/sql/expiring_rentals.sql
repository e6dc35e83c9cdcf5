-- Rental periods ending in the three days from the window start.
WITH pe AS (SELECT DISTINCT r.rental_number, p.end_time AS period_end
            FROM rentals r, unnest(r.periods) AS u(p)
            WHERE p.end_time BETWEEN TIMESTAMP '2026-06-15 12:00:00' AND TIMESTAMP '2026-06-18 12:00:00')
SELECT r.rental_number, CAST(r.branch_number AS VARCHAR) || CAST(r.room_number AS VARCHAR) AS room_label, r.end_time AS expected_end,
       pe.period_end, date_diff('hour', pe.period_end, TIMESTAMP '2026-06-18 12:00:00') AS remaining_hours,
       r.booker_num, g.first_name || ' ' || coalesce(g.middle_name || ' ', '') || g.last_name AS booker_name
FROM pe JOIN rentals r ON r.rental_number = pe.rental_number
JOIN guests g ON g.customer_num = r.booker_num
