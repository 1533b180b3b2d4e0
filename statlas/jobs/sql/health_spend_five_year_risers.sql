-- The ten countries with the largest five-year rise in health spending.
-- uses: country_indicators
SELECT
    later.country_code,
    later.country_name,
    later.year,
    later.expenditure_health AS health_expenditure,
    earlier.expenditure_health AS earlier_expenditure,
    later.expenditure_health - earlier.expenditure_health AS expenditure_increase
FROM country_indicators AS later
JOIN country_indicators AS earlier ON earlier.country_code = later.country_code AND earlier.year = later.year - 5
WHERE expenditure_increase IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY later.country_code ORDER BY expenditure_increase DESC, later.year) = 1
ORDER BY expenditure_increase DESC, later.country_code
LIMIT 10
