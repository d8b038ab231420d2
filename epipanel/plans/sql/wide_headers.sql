-- The day that each header after the fourth names, or null, per wide file.
SELECT file_id, file_kind AS metric,
       [CASE WHEN regexp_full_match(f, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(f, '%m/%d/%y')::DATE END
        FOR f IN coalesce(fields[5:], [])] AS days
FROM {split_lines}
WHERE line_no = 0 AND file_kind IN ('confirmed', 'recovered', 'deaths')
