-- Each employee with their position in the order of the ids.
SELECT row_number() OVER (ORDER BY employee_id) AS position, * FROM (${dim_employees})
