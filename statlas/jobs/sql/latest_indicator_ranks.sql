-- Each series' latest value, ranked within its region.
-- uses: regional_observations
SELECT
    *,
    rank() OVER (PARTITION BY region_name, indicator_code ORDER BY value DESC) AS region_rank,
    count(*) OVER (PARTITION BY region_name, indicator_code) AS peer_count
FROM (
    SELECT country_code, indicator_code, region_name, year, value
    FROM regional_observations
    QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
)
