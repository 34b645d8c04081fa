WITH RECURSIVE teams(manager, member) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT manager, employee_id FROM teams JOIN employees ON reports_to = member
)
SELECT manager AS employee_id, count(DISTINCT member) AS team_size,
    count(invoice_line_id) AS team_sales, coalesce(sum(amount), 0) AS team_revenue
FROM teams LEFT JOIN (${sales}) s ON s.employee_id = member
GROUP BY manager
