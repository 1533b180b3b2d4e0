-- The ten largest steps in health spending within a country name.
-- uses: regional_observations
SELECT
    country_name,
    year,
    value AS health_expenditure,
    lag(value) OVER series AS prev_year_expenditure,
    value - lag(value) OVER series AS expenditure_increase
FROM regional_observations
WHERE measure = 'expenditure_health'
WINDOW series AS (PARTITION BY country_name ORDER BY year, country_code)
QUALIFY row_number() OVER series > 1
ORDER BY expenditure_increase DESC, country_name, year, country_code
LIMIT 10
