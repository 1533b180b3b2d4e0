-- The share of each region's countries that report each indicator in each year.
-- uses: regional_observations
WITH expected AS (
    SELECT *, unnest((SELECT list(DISTINCT year) FROM indicator_cells)) AS year
    FROM (
        SELECT *, unnest((SELECT list(indicator_code) FROM indicator_catalog)) AS indicator_code
        FROM (SELECT region_name, count(*) AS country_count FROM country_geography GROUP BY ALL)
    )
)
SELECT
    expected.region_name, expected.indicator_code, expected.year, indicator_catalog.topic, country_count,
    count(seen.value) AS reporting_count,
    count(seen.value) / any_value(country_count) AS completeness
FROM expected
JOIN indicator_catalog USING (indicator_code)
LEFT JOIN regional_observations AS seen
    ON seen.region_name IS NOT DISTINCT FROM expected.region_name
    AND seen.indicator_code = expected.indicator_code
    AND seen.year = expected.year
GROUP BY ALL
