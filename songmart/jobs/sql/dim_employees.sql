SELECT DISTINCT employee_id, 2026 - year(birth_date) AS employee_age,
    country AS employee_nationality, NULL::VARCHAR AS employee_gender
FROM employees
