-- Tests per location and feed day. Each row is joined to the segment between two reports that covers it.
WITH points AS {feed_points},
reports AS (SELECT iso_code, x, y FROM points WHERE y <> 0),
segments AS (
    SELECT iso_code, x AS x1, y AS y1, lead(x) OVER code AS x2, lead(y) OVER code AS y2,
           lag(x) OVER code IS NULL AS is_first, lead(x, 2) OVER code IS NULL AS is_last
    FROM reports
    WINDOW code AS (PARTITION BY iso_code ORDER BY x)
    QUALIFY x2 IS NOT NULL
),
announced AS (
    SELECT p.*, coalesce(r.y, 0) AS announced
    FROM points p ASOF LEFT JOIN reports r ON r.iso_code = p.iso_code AND p.x >= r.x
),
rounded AS (
    SELECT p.iso_code, date,
           round_even(CASE WHEN x1 IS NULL THEN announced
                           WHEN y <> 0 THEN greatest(y, 0)
                           ELSE greatest((y2 - y1) / (x2 - x1) * (x - x1) + y1, 0) END, 0)::BIGINT AS tested,
           round_even(y, 0)::BIGINT AS tested_reported,
           round_even(announced, 0)::BIGINT AS tested_announced,
           (y = 0)::BIGINT AS tested_is_extrapolated
    FROM announced p
    LEFT JOIN segments s ON s.iso_code = p.iso_code AND (x >= x1 OR is_first) AND (x < x2 OR is_last)
)
SELECT lu_id, date, tested, tested_reported, tested_announced, tested - tested_announced AS tested_extrapolated,
       tested_is_extrapolated
FROM rounded JOIN {dimension} ON iso3 = iso_code
