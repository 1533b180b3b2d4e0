-- Mean GDP and unemployment per region and year in which either is known.
-- uses: country_indicators
SELECT region_name, year, avg(gdp) AS average_gdp, avg(unemp) AS average_unemployment
FROM country_indicators
WHERE coalesce(gdp, unemp) IS NOT NULL
GROUP BY ALL
