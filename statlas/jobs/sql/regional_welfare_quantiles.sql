-- Population-weighted consumption percentiles per region.
-- uses: latest_distributions
WITH ranked AS (
    SELECT
        region_name,
        consumption,
        sum(reporting_pop) OVER (PARTITION BY region_name ORDER BY consumption) AS at_or_below,
        sum(reporting_pop) OVER (PARTITION BY region_name) AS total,
        count(DISTINCT country_code) OVER (PARTITION BY region_name) AS country_count
    FROM latest_distributions
)
SELECT region_name, level::INTEGER AS percent, min(consumption) AS consumption, country_count
FROM (SELECT *, unnest(range(10, 100, 10)) AS level FROM ranked)
WHERE at_or_below * 100 >= total * level
GROUP BY region_name, level, country_count
