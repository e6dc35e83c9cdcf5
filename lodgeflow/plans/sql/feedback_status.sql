-- Feedback with decoded status.
SELECT f.feedback_number, g.customer_num, f.employee_num, f.description, f.satisfaction,
       CASE upper(trim(f.status)) WHEN 'I' THEN 'Ignored' WHEN 'H' THEN 'High Priority'
            WHEN 'L' THEN 'Low Priority' WHEN 'R' THEN 'Reviewed' ELSE 'Unknown' END AS status_label,
       f.created_time
FROM guests g, unnest(g.feedback) AS u(f)
