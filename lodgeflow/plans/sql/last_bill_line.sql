-- Highest line number per bill, 1 when it has none.
SELECT billing_number, CAST(coalesce(list_max(list_transform(lines, lambda l: l.line_number)), 1) AS INTEGER) AS last_line
FROM bills
