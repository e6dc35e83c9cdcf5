-- Unpaid bills with Pending lines older than 30 days at the reporting instant.
WITH p AS (SELECT b.billing_number, b.rental_number, b.customer_num, l.amount, l.line_time
           FROM bills b, unnest(b.lines) AS u(l)
           WHERE b.transaction_number IS NULL AND upper(trim(l.status)) = 'PENDING' AND l.line_time IS NOT NULL),
g AS (SELECT billing_number, rental_number, customer_num, count(*) AS pending_lines,
             CAST(sum(coalesce(amount, 0)) AS DECIMAL(29,4)) AS pending_amount, min(line_time) AS oldest_pending
      FROM p GROUP BY ALL)
SELECT g.billing_number, g.rental_number, r.branch_number, g.customer_num,
       c.first_name || ' ' || coalesce(c.middle_name || ' ', '') || c.last_name AS customer_name,
       g.pending_lines, g.pending_amount, g.oldest_pending,
       CAST(date_diff('day', CAST(g.oldest_pending AS DATE), DATE '2026-06-15') AS INTEGER) AS days_overdue
FROM g LEFT JOIN (SELECT DISTINCT ON (rental_number) * FROM rentals ORDER BY rental_number) r
  ON r.rental_number = g.rental_number
LEFT JOIN (SELECT DISTINCT ON (customer_num) * FROM guests ORDER BY customer_num) c ON c.customer_num = g.customer_num
WHERE g.oldest_pending <= TIMESTAMP '2026-05-16 12:00:00'
