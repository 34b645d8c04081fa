-- The well-formed records that have an id, with whether each is the first of that id.
SELECT file_kind, file_no, line_no, try_cast(v[1] AS BIGINT) AS id, v,
    row_number() OVER (PARTITION BY file_kind, id ORDER BY file_no, line_no) = 1 AS is_first
FROM (${checked_records})
WHERE reason IS NULL AND v[1] IS NOT NULL
