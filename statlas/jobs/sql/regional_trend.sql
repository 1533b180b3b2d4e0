-- One region's mean GDP and unemployment in each later year with any observation.
-- uses: regional_observations
SELECT
    region_name,
    year,
    avg(value) FILTER (measure = 'gdp') AS average_gdp,
    avg(value) FILTER (measure = 'unemp') AS average_unemployment
FROM regional_observations
WHERE region_name = 'Latin America & Caribbean' AND year > 2010
GROUP BY ALL
ORDER BY year
