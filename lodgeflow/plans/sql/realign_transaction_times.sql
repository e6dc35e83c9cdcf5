-- Transaction times realigned after the newest bill they pay.
WITH nb AS (SELECT transaction_number, max(created_time) AS bt FROM bills WHERE transaction_number IS NOT NULL GROUP BY ALL)
SELECT p.transaction_number,
       CASE WHEN nb.bt IS NOT NULL THEN nb.bt + INTERVAL 30 MINUTE ELSE p.paid_time END AS paid_time,
       CASE WHEN nb.bt IS NOT NULL THEN p.paid_time - INTERVAL 30 MINUTE ELSE p.created_time END AS created_time,
       CASE WHEN nb.bt IS NOT NULL THEN p.created_time ELSE p.modified_time END AS modified_time
FROM payments p LEFT JOIN nb ON nb.transaction_number = p.transaction_number
