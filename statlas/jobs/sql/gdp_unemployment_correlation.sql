-- The correlation of GDP with unemployment per region.
-- uses: country_indicators
SELECT
    region_name,
    count(*) AS pair_count,
    count(DISTINCT country_code) AS country_count,
    if(count(DISTINCT gdp) > 1 AND count(DISTINCT unemp) > 1, corr(gdp, unemp), NULL) AS correlation
FROM country_indicators
WHERE year > 2010 AND gdp IS NOT NULL AND unemp IS NOT NULL
GROUP BY region_name
