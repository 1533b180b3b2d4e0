-- GDP per person for every panel row with a GDP.
-- uses: country_indicators
SELECT
    year, country_code, region_name, gdp,
    pop_0_14_female + pop_0_14_male + pop_15_64_female + pop_15_64_male
        + pop_65_plus_female + pop_65_plus_male AS population,
    if(population > 0, gdp / population, NULL) AS gdp_per_capita
FROM country_indicators
WHERE gdp IS NOT NULL
