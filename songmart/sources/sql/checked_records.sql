-- Each CSV record with its fields as written, its values v, and the first rule that it breaks.
WITH split AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') AS is_quoted_right,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM csv_lines JOIN (${file_layouts}) USING (file_kind)
    WHERE line_no <> 1
), unquoted AS (
    SELECT *, list_transform(fields, lambda f: CASE
        WHEN f IN ('', 'NULL', '"NULL"') THEN NULL
        WHEN f[1] = '"' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
        ELSE f END) AS v
    FROM split
)
SELECT file_kind, file_no, line_no, line_text, fields, v, CASE
    WHEN NOT is_quoted_right THEN 'quoting'
    WHEN len(v) <> len(types) THEN 'field_count'
    WHEN list_contains(list_transform(v, lambda x, i: x IS NULL OR CASE types[i]
        WHEN 'bigint' THEN regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(x, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
        WHEN 'time' THEN x >= '0001' AND length(x) = 19
            AND coalesce(try_cast(x AS TIMESTAMP)::VARCHAR = x, false)
        ELSE true END), false) THEN 'type'
    WHEN list_contains(
        list_transform(v, lambda x, i: length(x) > try_cast(types[i] AS INTEGER)), true
    ) THEN 'length'
    END AS reason
FROM unquoted
