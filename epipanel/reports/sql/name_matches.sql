-- The nearest name for each unknown feed code, from comparing it with every candidate.
-- levenshtein counts bytes, so each pair is first rewritten with one byte per distinct character.
WITH locations AS {dimension},
strangers AS (
    SELECT DISTINCT iso_code, location_name FROM testing_feed
    WHERE location_name IS NOT NULL AND iso_code IS NOT NULL
      AND iso_code NOT IN (SELECT iso3 FROM locations WHERE iso3 IS NOT NULL)
),
candidates AS (
    SELECT lu_id, coalesce(nullif(province_state, ''), country_region) AS matched_name
    FROM locations l WHERE NOT EXISTS (SELECT 1 FROM testing_feed WHERE iso_code = l.iso3)
),
spelled AS (
    SELECT name, regexp_extract_all(
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(?s).'
    ) AS letters
    FROM (SELECT location_name AS name FROM strangers UNION SELECT matched_name FROM candidates)
),
matches AS (
    SELECT a.name AS location_name, lu_id, matched_name,
           levenshtein(
               coalesce(array_to_string([chr(list_position(list_sort(list_distinct(a.letters || b.letters)), c))
                                         FOR c IN a.letters], ''), ''),
               coalesce(array_to_string([chr(list_position(list_sort(list_distinct(a.letters || b.letters)), c))
                                         FOR c IN b.letters], ''), '')
           )::INT AS edit_distance
    FROM candidates
    JOIN spelled b ON b.name = matched_name
    JOIN spelled a ON abs(len(a.letters) - len(b.letters)) <= 2
    QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY edit_distance, lu_id) = 1
)
SELECT iso_code, s.location_name, lu_id, matched_name, edit_distance
FROM strangers s LEFT JOIN matches m ON m.location_name = s.location_name AND edit_distance <= 2
