-- Bill-paying transactions per year.
SELECT CAST(year(paid_time) AS INTEGER) AS year, count(DISTINCT transaction_number) AS transactions
FROM payments WHERE transaction_number IN (SELECT transaction_number FROM bills WHERE transaction_number IS NOT NULL)
GROUP BY ALL
