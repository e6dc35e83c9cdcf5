-- Per rental and withdrawn supply: rental facts, billed total and quantity.
WITH w AS (SELECT s.rental_number, coalesce(e.supply_number, e.returning_supply_number) AS supply_number,
                  CAST(sum(e.quantity) AS BIGINT) AS withdrawn
           FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries ORDER BY entry_number) e JOIN room_services s ON s.service_number = e.service_number
           WHERE upper(trim(e.entry_type)) = 'W' AND coalesce(e.supply_number, e.returning_supply_number) IS NOT NULL
           GROUP BY ALL),
bt AS (SELECT b.rental_number, sum(l.amount) AS billed FROM bills b, unnest(b.lines) AS u(l) GROUP BY ALL)
SELECT w.rental_number, w.supply_number, r.start_time,
       list_max(list_transform(r.periods, lambda p: p.start_time)) AS latest_period_start,
       r.branch_number, r.room_number,
       CAST(len(list_distinct(list_filter(r.guests, lambda g: g IS NOT NULL))) AS INTEGER) AS party_size,
       CAST(coalesce(bt.billed, 0) AS DECIMAL(29,4)) AS billed_total, r.deposit, w.withdrawn
FROM w JOIN rentals r ON r.rental_number = w.rental_number
LEFT JOIN bt ON bt.rental_number = w.rental_number
