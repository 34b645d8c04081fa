SELECT table_name, column_name, count(c.table_name) AS row_count,
    count(c.table_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM (${declared_columns}) LEFT JOIN (${staged_cells}) c USING (table_name, column_name)
WHERE file_kind <> 'mediatype'
GROUP BY ALL
