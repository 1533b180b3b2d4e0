-- Means over all pairs of an estimate and an observed year of its country.
-- uses: poverty_surveys, observations
SELECT region_name, avg(gini) AS average_gini, avg(poverty_line) AS average_poverty_line
FROM poverty_surveys
JOIN (SELECT DISTINCT country_code, year FROM observations) USING (country_code)
WHERE region_code IS NOT NULL
GROUP BY ALL
ORDER BY average_gini DESC NULLS LAST, region_name
