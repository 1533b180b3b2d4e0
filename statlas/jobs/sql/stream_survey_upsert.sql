-- The latest issue of every fully identified estimate.
-- uses: surveys_clean
SELECT
    country_code, survey_year, survey_acronym, survey_coverage, reporting_level, welfare_type, poverty_line,
    row_id, headcount, poverty_gap, poverty_severity, gini, reporting_pop
FROM surveys_clean
WHERE country_code IS NOT NULL AND survey_year IS NOT NULL AND survey_acronym IS NOT NULL
    AND survey_coverage IS NOT NULL AND reporting_level IS NOT NULL
    AND welfare_type IS NOT NULL AND poverty_line IS NOT NULL
QUALIFY row_id = max(row_id) OVER (
    PARTITION BY country_code, survey_year, survey_acronym, survey_coverage, reporting_level, welfare_type, poverty_line
)
