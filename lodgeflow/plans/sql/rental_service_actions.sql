-- Per room service with actions: category, named action list and minutes.
WITH cat AS (SELECT a.action_id, min(a.action_name) AS action_name
             FROM (SELECT unnest(requested_actions) AS a FROM room_services
                   UNION ALL SELECT unnest(routine_actions) AS a FROM room_services) x
             WHERE a.action_id IS NOT NULL GROUP BY a.action_id),
s AS (SELECT *, list_distinct(list_filter(list_transform(requested_actions, lambda x: x.action_id), lambda i: i IS NOT NULL)) AS req,
             list_distinct(list_filter(list_transform(routine_actions, lambda x: x.action_id), lambda i: i IS NOT NULL)) AS rout
      FROM room_services),
ids AS (SELECT service_number, CASE WHEN len(rout) > 0 THEN rout ELSE req END AS ids FROM s),
named AS (SELECT ids.service_number, string_agg('{' || CAST(i AS VARCHAR) || ':"' || coalesce(c.action_name, '') || '"}', ',' ORDER BY i) AS actions,
                 count(*) AS action_count
          FROM ids, unnest(ids.ids) AS u(i) LEFT JOIN cat c ON c.action_id = i GROUP BY ids.service_number)
SELECT s.rental_number, s.service_number,
       CASE WHEN len(s.req) > 0 THEN 'Requested Service' ELSE 'Routine Service' END AS category,
       named.action_count, named.actions, s.start_time, s.end_time,
       date_diff('minute', s.start_time, s.end_time) AS minutes
FROM s JOIN named ON named.service_number = s.service_number
