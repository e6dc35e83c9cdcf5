-- At most three lowest distinct phones per customer.
SELECT customer_num, phone FROM (
  SELECT customer_num, phone, row_number() OVER (PARTITION BY customer_num ORDER BY phone) AS rn
  FROM (SELECT DISTINCT g.customer_num, p AS phone FROM guests g, unnest(g.phones) AS u(p) WHERE p IS NOT NULL))
WHERE rn <= 3
