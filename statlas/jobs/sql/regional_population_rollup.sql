-- Population and age structure per year, by region and in all.
-- uses: country_indicators
SELECT
    if(grouping(region_name) = 1, 'world', 'region') AS scope,
    region_name,
    year,
    count(*) AS country_count,
    sum(pop_0_14_female + pop_0_14_male) AS children,
    sum(pop_15_64_female + pop_15_64_male) AS working_age,
    sum(pop_65_plus_female + pop_65_plus_male) AS elderly,
    children + working_age + elderly AS population,
    if(working_age > 0, (children + elderly) / working_age, NULL) AS dependency_ratio,
    if(population > 0, sum(pop_0_14_female + pop_15_64_female + pop_65_plus_female) / population, NULL) AS female_share
FROM country_indicators
WHERE COLUMNS('^pop_[0-9]') IS NOT NULL
GROUP BY year, ROLLUP (region_name)
