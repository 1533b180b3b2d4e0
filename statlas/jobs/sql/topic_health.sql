-- The health measures per country and year.
-- uses: observations
SELECT
    year, country_code,
    max(value) FILTER (measure = 'hospital_beds') AS hospital_beds,
    max(value) FILTER (measure = 'physicians') AS physicians,
    max(value) FILTER (measure = 'expenditure_health') AS expenditure
FROM observations
WHERE topic = 'health'
GROUP BY ALL
