-- Customers with their age at the reporting instant.
SELECT customer_num, birth_date, CAST(2026 - year(birth_date) - CASE WHEN 615 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age FROM guests
