-- Each code's latest delivered group.
SELECT fields[1] AS iso2, fields[2] AS country_group, file_id, line_no,
       count(*) OVER (PARTITION BY fields[1]) AS deliveries
FROM {split_lines}
WHERE file_kind = 'groups' AND line_no <> 0 AND len(fields) = 2
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_id DESC, line_no DESC) = 1
