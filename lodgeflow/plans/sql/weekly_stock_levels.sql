-- Stock of each supply at each branch at the end of every week that starts on a Sunday.
WITH e AS (SELECT branch_number, coalesce(supply_number, returning_supply_number) AS supply_number,
                  CASE upper(trim(entry_type)) WHEN 'W' THEN -quantity ELSE quantity END AS moved,
                  CAST(overseen_time AS DATE) - CAST(dayofweek(overseen_time) AS INTEGER) AS week
           FROM (SELECT DISTINCT ON (entry_number) * FROM stock_entries)
           WHERE upper(trim(entry_type)) IN ('P', 'R', 'W') AND quantity IS NOT NULL
             AND coalesce(supply_number, returning_supply_number) IS NOT NULL),
w AS (SELECT branch_number, supply_number, week, sum(moved) AS change FROM e GROUP BY ALL),
p AS (SELECT branch_number, supply_number, min(week) AS first_week FROM e GROUP BY ALL),
g AS (SELECT branch_number, supply_number,
             CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP), CAST((SELECT max(week) FROM e) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week
      FROM p)
SELECT g.branch_number, g.supply_number, g.week AS week_start,
       CAST(sum(coalesce(w.change, 0)) OVER (PARTITION BY g.branch_number, g.supply_number ORDER BY g.week) AS BIGINT) AS on_hand,
       CAST(coalesce(w.change, 0) AS BIGINT) AS change
FROM g LEFT JOIN w ON w.branch_number = g.branch_number AND w.supply_number = g.supply_number AND w.week = g.week
