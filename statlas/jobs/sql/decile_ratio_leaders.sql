-- The fifteen largest ratios of the richest to the poorest tenth.
-- uses: poverty_surveys
SELECT country_name, survey_year, poverty_line, decile10 / decile1 AS top_to_bottom_ratio
FROM poverty_surveys
WHERE decile1 > 0 AND decile10 IS NOT NULL
ORDER BY top_to_bottom_ratio DESC, country_name, survey_year, poverty_line
LIMIT 15
