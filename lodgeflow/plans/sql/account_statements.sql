-- Monthly statement of account per customer: what bills charge, what their payments credit, and the running balance.
WITH charges AS (
    SELECT b.customer_num, coalesce(l.line_time, b.created_time) AS moved, l.amount AS charged, 0 AS paid
    FROM bills b, unnest(b.lines) AS u(l) WHERE l.amount IS NOT NULL
), payers AS (
    SELECT transaction_number, arg_min(customer_num, billing_number) AS customer_num
    FROM bills WHERE transaction_number IS NOT NULL GROUP BY transaction_number
), moves AS (
    SELECT * FROM charges
    UNION ALL
    SELECT n.customer_num, p.paid_time, 0, p.amount FROM payments p JOIN payers n USING (transaction_number) WHERE p.wage IS NULL
), months AS (
    SELECT customer_num, year(moved)::INTEGER AS year, month(moved)::INTEGER AS month,
           sum(charged)::DECIMAL(38,4) AS charged, coalesce(sum(paid), 0)::DECIMAL(38,4) AS paid
    FROM moves GROUP BY ALL
), balanced AS (
    SELECT *, (sum(charged - paid) OVER (PARTITION BY customer_num ORDER BY year, month))::DECIMAL(38,4) AS closing FROM months
)
SELECT customer_num, year, month, (closing - charged + paid)::DECIMAL(38,4) AS opening, charged, paid, closing FROM balanced
