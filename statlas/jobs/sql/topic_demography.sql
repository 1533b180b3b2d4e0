-- The demography measures per country and year.
-- uses: observations
SELECT
    year, country_code,
    max(value) FILTER (measure = 'pop_density') AS pop_density,
    max(value) FILTER (measure = 'net_migration') AS net_migration,
    max(value) FILTER (measure = 'birth_rate') AS birth_rate,
    max(value) FILTER (measure = 'death_rate') AS death_rate,
    max(value) FILTER (measure = 'rural_pop') AS rural_pop,
    max(value) FILTER (measure = 'urban_pop') AS urban_pop
FROM observations
WHERE topic = 'demography'
GROUP BY ALL
