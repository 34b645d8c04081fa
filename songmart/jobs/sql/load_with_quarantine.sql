SELECT file_kind, file_no, line_no, reason, line_text
FROM (${checked_records})
WHERE reason IS NOT NULL
