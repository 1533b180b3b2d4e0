-- Each estimate with the latest panel row with a GDP, at most five years old.
-- uses: surveys_clean, country_indicators
SELECT
    row_id, estimate.country_code, survey_year, headcount, gini,
    panel.year AS indicator_year, gdp, unemp, expenditure_health
FROM surveys_clean AS estimate
LEFT JOIN country_indicators AS panel
    ON panel.country_code = estimate.country_code
    AND survey_year::BIGINT - panel.year BETWEEN 0 AND 5
    AND gdp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY panel.year DESC) = 1
