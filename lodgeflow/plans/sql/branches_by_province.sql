-- Branches of one province with their headcount.
SELECT b.branch_number, b.branch_name, b.province, count(*) AS headcount
FROM branches b JOIN staff s ON s.branch_number = b.branch_number
WHERE lower(trim(b.province)) = lower(trim('Nakhon Lamphun'))
GROUP BY b.branch_number, b.branch_name, b.province
