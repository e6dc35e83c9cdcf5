-- Rental ends reset to the last period's end at midnight.
SELECT rental_number, CAST(CAST(list_max(list_transform(periods, lambda p: p.end_time)) AS DATE) AS TIMESTAMP) AS end_time
FROM rentals
