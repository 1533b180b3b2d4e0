-- Each region's mean log deviation, and its parts within and between countries.
-- uses: latest_distributions
WITH compared AS (
    SELECT
        *,
        avg(consumption) OVER (PARTITION BY country_code) AS country_mean,
        reporting_pop / sum(reporting_pop) OVER region AS weight,
        sum(reporting_pop * consumption) OVER region / sum(reporting_pop) OVER region AS region_mean
    FROM latest_distributions
    WINDOW region AS (PARTITION BY region_name)
)
SELECT
    region_name,
    count(DISTINCT country_code) AS country_count,
    sum(weight * ln(country_mean / consumption)) AS within_countries,
    sum(weight * ln(region_mean / country_mean)) AS between_countries,
    sum(weight * ln(region_mean / consumption)) AS mean_log_deviation
FROM compared
GROUP BY region_name
