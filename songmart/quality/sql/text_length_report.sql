SELECT table_name, column_name, declared_length, max(length(value)) AS longest,
    count(*) FILTER (length(value) > declared_length) AS too_long
FROM (${declared_columns}) LEFT JOIN (${staged_cells}) USING (table_name, column_name)
WHERE file_kind <> 'mediatype' AND declared_length IS NOT NULL
GROUP BY ALL
