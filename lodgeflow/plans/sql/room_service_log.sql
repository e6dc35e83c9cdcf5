-- Per room service: label, category, type and actions.
WITH a AS (SELECT service_number,
                  list_sort(list_distinct(list_filter(list_transform(requested_actions, lambda x: x.action_id), lambda i: i IS NOT NULL))) AS req,
                  list_sort(list_distinct(list_filter(list_transform(routine_actions, lambda x: x.action_id), lambda i: i IS NOT NULL))) AS rout
           FROM room_services)
SELECT s.service_number,
       CAST(r.branch_number AS VARCHAR) || CAST(r.room_number AS VARCHAR) AS room_label,
       CASE WHEN len(a.req) > 0 THEN 'Requested Service' WHEN len(a.rout) > 0 THEN 'Routine Service'
            ELSE 'Undefined' END AS category,
       CASE WHEN upper(trim(s.service_type)) = 'R' THEN 'Resupply' ELSE 'Cleaning' END AS service_type,
       CAST(CASE WHEN len(a.req) > 0 THEN len(a.req) WHEN len(a.rout) > 0 THEN len(a.rout) ELSE 0 END AS BIGINT) AS action_count,
       CASE WHEN len(a.rout) > 0 THEN array_to_string(a.rout, ';')
            WHEN len(a.req) > 0 THEN array_to_string(a.req, ';') END AS action_ids,
       s.rental_number, s.start_time, s.end_time
FROM room_services s JOIN a ON a.service_number = s.service_number
LEFT JOIN rentals r ON r.rental_number = s.rental_number
