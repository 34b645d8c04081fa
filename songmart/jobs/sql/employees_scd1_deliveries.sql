SELECT try_cast(v[1] AS BIGINT) AS employee_id,
    2026 - year(try_cast(v[6] AS TIMESTAMP)) AS employee_age, v[11] AS employee_nationality,
    NULL::VARCHAR AS employee_gender, file_no AS last_file_no
FROM (${checked_records})
WHERE file_kind = 'employee' AND reason IS NULL AND v[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY file_no DESC, line_no DESC) = 1
