-- Owners with more than three distinct phones.
SELECT 'customer' AS owner_kind, customer_num AS owner_num, CAST(len(list_distinct(phones)) AS BIGINT) AS phones
FROM guests WHERE len(list_distinct(phones)) > 3
UNION ALL
SELECT 'employee', employee_num, CAST(len(list_distinct(phones)) AS BIGINT) FROM staff WHERE len(list_distinct(phones)) > 3
