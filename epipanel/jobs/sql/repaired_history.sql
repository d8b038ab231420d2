-- The daily history after each unknown feed code with exactly one candidate has taken that code.
WITH locations AS MATERIALIZED {dimension},
names AS (
    SELECT DISTINCT iso_code, location_name, iso_code IN (SELECT iso3 FROM locations WHERE iso3 IS NOT NULL) AS known
    FROM testing_feed
    WHERE iso_code IS NOT NULL AND location_name <> ''
),
shared AS (
    SELECT u.iso_code, k.iso_code AS candidate FROM names u JOIN names k USING (location_name) WHERE k.known AND NOT u.known
),
mapping AS (
    SELECT iso_code, min(candidate) AS known_code
    FROM (
        SELECT * FROM shared
        UNION ALL
        SELECT iso_code, iso3 FROM {name_matches} JOIN locations USING (lu_id)
        WHERE iso_code NOT IN (SELECT iso_code FROM shared)
    )
    GROUP BY iso_code
    HAVING count(DISTINCT candidate) = 1
),
recoded_feed AS MATERIALIZED (
    SELECT f.* REPLACE (coalesce(known_code, f.iso_code) AS iso_code), known_code
    FROM testing_feed f LEFT JOIN mapping m ON m.iso_code = f.iso_code
)
SELECT * FROM (
    WITH testing_feed AS (SELECT * FROM recoded_feed)
    SELECT h.*, recoded_rows
    FROM {daily_history} h
    JOIN locations l USING (lu_id)
    JOIN (SELECT iso_code, date, count(known_code) AS recoded_rows FROM {usable_feed} GROUP BY ALL) r
        ON r.iso_code = l.iso3 AND r.date = h.date
)
