-- The yearly change in poverty within each run of comparable surveys.
-- uses: surveys_clean
WITH usable AS (
    SELECT
        country_code, reporting_level, welfare_type, survey_comparability, poverty_line,
        survey_year, headcount, row_id
    FROM surveys_clean
),
yearly AS (
    SELECT * EXCLUDE (headcount, row_id), arg_max(headcount, row_id) AS rate
    FROM usable
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
spells AS (
    SELECT
        * EXCLUDE (survey_year, rate),
        count(*) AS year_count,
        min(survey_year) AS first_year,
        max(survey_year) AS last_year,
        arg_min(rate, survey_year) AS first_headcount,
        arg_max(rate, survey_year) AS last_headcount
    FROM yearly
    GROUP BY ALL
)
SELECT *, (last_headcount - first_headcount) / (last_year::BIGINT - first_year) AS annual_change
FROM spells
WHERE year_count >= 2
