-- Statistics of every indicator per region and year.
-- uses: regional_observations
SELECT
    region_name, indicator_code, year,
    count(*) AS country_count,
    avg(value) AS mean_value,
    median(value) AS median_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM regional_observations
GROUP BY ALL
