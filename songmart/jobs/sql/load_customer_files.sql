SELECT file_no, line_no, try_cast(v[1] AS BIGINT) AS customer_id, v[2] AS first_name,
    v[3] AS last_name, v[4] AS company, v[5] AS address, v[6] AS city, v[7] AS state,
    v[8] AS country, v[9] AS postal_code, v[10] AS phone, v[11] AS fax, v[12] AS email,
    try_cast(v[13] AS BIGINT) AS support_rep_id
FROM (${checked_records})
WHERE file_kind = 'customer' AND reason IS NULL
