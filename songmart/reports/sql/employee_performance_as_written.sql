SELECT position AS employee_id, employee_age AS age, employee_nationality AS nationality,
    coalesce(sum(copies), 0)::DECIMAL(38, 0) AS total_interactions,
    sum(copies * amount) AS total_revenue
FROM (${numbered_staff}) e LEFT JOIN (${multiplied_sales}) s ON s.employee_id = e.employee_id
GROUP BY position, employee_age, employee_nationality
