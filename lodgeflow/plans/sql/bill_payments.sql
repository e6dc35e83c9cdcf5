-- Per bill: billed, discount and paid totals.
SELECT b.rental_number, b.billing_number, b.customer_num,
       CAST(coalesce((SELECT sum(l.amount) FROM (SELECT unnest(b.lines) AS l)), 0) AS DECIMAL(29,4)) AS billed,
       CAST(coalesce((SELECT sum(l.discount) FROM (SELECT unnest(b.lines) AS l)), 0) AS DECIMAL(29,4)) AS discount,
       p.amount AS transacted
FROM bills b LEFT JOIN payments p ON p.transaction_number = b.transaction_number
