-- The data lines that have as many fields as their file's header.
WITH lines AS {split_lines}
SELECT l.*, h.fields AS header
FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 0
WHERE l.line_no <> 0 AND len(l.fields) = len(h.fields)
