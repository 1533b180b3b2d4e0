-- All estimates numbered from the most unequal.
-- uses: surveys_clean
SELECT
    row_number() OVER (ORDER BY gini DESC NULLS LAST, country_code, survey_year, row_id) AS place,
    row_id, country_code, survey_year, gini
FROM surveys_clean
ORDER BY place
