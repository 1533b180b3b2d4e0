-- The first five rows of the panel.
-- uses: country_indicators
SELECT *
FROM country_indicators
ORDER BY year, country_code
LIMIT 5
