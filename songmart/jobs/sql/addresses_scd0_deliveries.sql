WITH places AS (
    SELECT v[8] AS address, v[12] AS postal_code, v[9] AS city, v[10] AS state,
        min(file_no) AS first_file_no
    FROM (${identified_records})
    WHERE file_kind = 'employee' AND v[8] IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_file_no, address,
        postal_code NULLS LAST, city NULLS LAST, state NULLS LAST) AS address_id,
    split_part(address, ' ', 1) AS street, postal_code, city, state, first_file_no
FROM places
