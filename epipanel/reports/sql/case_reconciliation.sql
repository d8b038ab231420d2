-- The two providers' case counts compared per code.
WITH counted AS (
    SELECT iso3, date, sum(cumulative)::BIGINT AS cases
    FROM (SELECT DISTINCT iso3, country_region, province_state FROM {dimension}) d
    JOIN {confirmed_cells} c USING (country_region, province_state)
    GROUP BY ALL
),
fed AS (
    SELECT iso_code, date, round_even(sum(total_cases), 0)::BIGINT AS cases
    FROM {usable_feed} WHERE isfinite(total_cases) GROUP BY ALL
)
SELECT a.iso3, count(*) AS compared_days, count(*) FILTER (b.cases = a.cases) AS equal_days,
       count(*) FILTER (b.cases <> a.cases AND b.cases = earlier.cases) AS day_late_days,
       max(abs(b.cases - a.cases)) AS max_difference,
       first(a.date ORDER BY abs(b.cases - a.cases) DESC, a.date) AS worst_date
FROM counted a
JOIN fed b ON b.iso_code = a.iso3 AND b.date = a.date
LEFT JOIN counted earlier ON earlier.iso3 = a.iso3 AND earlier.date = a.date - 1
GROUP BY a.iso3
