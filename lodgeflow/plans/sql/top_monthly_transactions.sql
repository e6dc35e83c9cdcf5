-- Ten largest bill payments per branch, year and month; unpaid bills in a null-month group.
WITH b AS (SELECT b.billing_number, b.customer_num, b.transaction_number, r.branch_number,
                  p.amount, CAST(year(p.paid_time) AS INTEGER) AS year, CAST(month(p.paid_time) AS INTEGER) AS month
           FROM bills b JOIN rentals r ON r.rental_number = b.rental_number
           LEFT JOIN payments p ON p.transaction_number = b.transaction_number),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY branch_number, year, month
                                        ORDER BY amount DESC NULLS LAST, billing_number) AS INTEGER) AS rank
      FROM b)
SELECT k.branch_number, k.year, k.month, k.rank, k.billing_number, k.transaction_number, k.amount,
       k.customer_num, g.first_name || ' ' || coalesce(g.middle_name || ' ', '') || g.last_name AS customer_name
FROM k LEFT JOIN guests g ON g.customer_num = k.customer_num
WHERE k.rank <= 10
