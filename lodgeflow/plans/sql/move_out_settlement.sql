-- Rentals whose last period ended by the reporting instant: deposit against pending charges.
WITH m AS (SELECT rental_number, max(p.end_time) AS move_out FROM rentals, unnest(periods) AS u(p) GROUP BY ALL),
o AS (SELECT rental_number, sum(l.amount) AS owed FROM bills, unnest(lines) AS u(l) WHERE upper(trim(l.status)) = 'PENDING' GROUP BY ALL),
i AS (SELECT rental_number, sum(len(damages)) AS damages FROM inspections GROUP BY ALL)
SELECT r.rental_number, r.branch_number, r.room_number, r.booker_num, m.move_out, r.deposit, coalesce(owed, 0) AS outstanding,
       r.deposit - coalesce(owed, 0) AS refund, i.rental_number IS NOT NULL AS inspected, CAST(coalesce(damages, 0) AS BIGINT) AS damages
FROM rentals r JOIN m USING (rental_number) LEFT JOIN o USING (rental_number) LEFT JOIN i ON i.rental_number = r.rental_number
WHERE m.move_out <= TIMESTAMP '2026-06-15 12:00:00'
