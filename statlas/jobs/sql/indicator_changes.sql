-- Every observation with the change since the one before.
-- uses: observations
SELECT
    country_code, indicator_code, year, value,
    lag(year) OVER series AS prev_year,
    lag(value) OVER series AS prev_value,
    value - prev_value AS abs_change,
    if(prev_value > 0, value / prev_value, NULL) AS growth_factor
FROM observations
WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
