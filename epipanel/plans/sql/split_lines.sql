-- Each delivered line with its file's kind and its fields: null if the quoting is broken, empty ones null.
WITH lines AS (
    SELECT l.file_id, l.line_no, h.file_kind, CASE h.file_kind WHEN 'groups' THEN chr(9) ELSE ',' END AS mark,
           regexp_replace(regexp_replace(l.line_text, '\r$', ''),
                          CASE l.line_no WHEN 0 THEN '^\x{FEFF}' ELSE '^' END, '') AS text
    FROM raw_file_lines l JOIN raw_file_lines h ON h.file_id = l.file_id AND h.line_no = 0
),
patterned AS (SELECT *, mark || '("(?:[^"]|"")*"|[^"' || mark || ']*)' AS pattern FROM lines)
SELECT file_id, line_no, file_kind,
       CASE WHEN regexp_full_match(mark || text, '(?:' || pattern || ')+') THEN
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(mark || text, pattern, 1)]
       END AS fields
FROM patterned
