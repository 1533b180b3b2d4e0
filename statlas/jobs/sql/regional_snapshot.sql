-- Countries, GDP and female labour share per region in one year.
-- uses: regional_observations
SELECT
    region_name,
    count(DISTINCT country_code) AS num_countries,
    avg(value) FILTER (measure = 'gdp') AS avg_gdp,
    median(value) FILTER (measure = 'gdp') AS median_gdp,
    min(value) FILTER (measure = 'labor_force_fem') AS min_female_labor_force,
    max(value) FILTER (measure = 'labor_force_fem') AS max_female_labor_force
FROM regional_observations
WHERE year = 2015
GROUP BY ALL
