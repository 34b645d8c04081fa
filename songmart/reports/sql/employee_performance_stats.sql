SELECT position AS employee_id, employee_age AS age, employee_nationality AS nationality,
    count(invoice_line_id) AS total_interactions, sum(amount) AS total_revenue
FROM (${numbered_staff}) e LEFT JOIN (${sales}) s ON s.employee_id = e.employee_id
GROUP BY position, employee_age, employee_nationality
