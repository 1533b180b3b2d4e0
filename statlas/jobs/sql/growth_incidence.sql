-- The yearly growth of each decile's consumption over every run of comparable national surveys.
-- uses: surveys_clean
WITH yearly AS (
    SELECT country_code, welfare_type, survey_comparability, survey_year, reporting_pce, [*COLUMNS('^decile')] AS shares
    FROM surveys_clean
    WHERE reporting_level = 'national' AND COLUMNS('^(decile|reporting_p)') > 0 AND survey_year IS NOT NULL
        AND country_code IS NOT NULL AND welfare_type IS NOT NULL AND survey_comparability IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country_code, welfare_type, survey_comparability, survey_year)
),
levels AS (
    SELECT *, generate_subscripts(shares, 1)::INTEGER AS decile, ln(unnest(shares) * reporting_pce) AS level
    FROM yearly
)
SELECT
    country_code, welfare_type, survey_comparability,
    min(survey_year) AS first_year,
    max(survey_year) AS last_year,
    decile,
    exp((arg_max(level, survey_year) - arg_min(level, survey_year)) / (last_year - first_year)) - 1 AS annual_growth
FROM levels
GROUP BY country_code, welfare_type, survey_comparability, decile
HAVING count(*) > 1
