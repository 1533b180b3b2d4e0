-- The cells that were reported with different values.
-- uses: indicators_long
SELECT
    country_code, indicator_code, year,
    count(value) AS value_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM indicators_long
WHERE country_code IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT value) > 1
