WITH spelled AS (
    SELECT c.file_kind, column_name, fields[column_no] AS field
    FROM (${declared_columns}) c
    LEFT JOIN (${checked_records}) r
        ON r.file_kind = c.file_kind AND coalesce(reason, '') NOT IN ('quoting', 'field_count')
)
SELECT file_kind, column_name,
    count(*) FILTER (field IN ('NULL', '"NULL"')) AS null_words,
    count(*) FILTER (field = '') AS bare_empty,
    count(*) FILTER (field = '""') AS quoted_empty,
    count(*) FILTER (field NOT IN ('NULL', '"NULL"', '', '""')) AS other_values
FROM spelled
GROUP BY ALL
