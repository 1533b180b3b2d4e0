-- The rows and columns of the two wide tables.
-- uses: country_indicators, poverty_surveys
SELECT 'country_indicators' AS table_name, count(*) AS row_count, 39 AS column_count FROM country_indicators
UNION ALL
SELECT 'poverty_surveys', count(*), 30 FROM poverty_surveys
