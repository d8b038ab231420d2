-- Confirmed cases by outcome, per level, member and date.
SELECT level, member, date, count(*) AS locations, sum(confirmed)::BIGINT AS confirmed, sum(active)::BIGINT AS active,
       sum(recovered)::BIGINT AS recovered, sum(probably_recovered)::BIGINT AS probably_recovered,
       sum(deaths)::BIGINT AS deaths, sum(deaths) / nullif(sum(confirmed), 0) AS fatality_ratio
FROM {history_by_level}
GROUP BY ALL
