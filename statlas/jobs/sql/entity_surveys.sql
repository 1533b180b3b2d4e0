-- The descriptive and poverty columns of every estimate.
-- uses: surveys_clean
SELECT
    country_code, welfare_type, survey_acronym, survey_comparability, comparable_spell, poverty_line,
    headcount, poverty_gap, poverty_severity, gini, reporting_pop, reporting_pce, distribution_type, spl,
    survey_year, survey_coverage, reporting_level
FROM surveys_clean
