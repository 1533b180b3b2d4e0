-- Ten rows per estimate, in order of decile number.
-- uses: surveys_clean
SELECT country_code, survey_year, survey_acronym, survey_coverage, reporting_level, name, value
FROM surveys_clean UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^decile')))
ORDER BY name[7:]::INTEGER
