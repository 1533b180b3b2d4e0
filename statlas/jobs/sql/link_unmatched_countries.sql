-- The likeliest surveyed country for each spelling of the series without a surveyed code.
-- uses: surveys_clean
WITH spellings AS (
    SELECT DISTINCT country_code AS code, country_name AS name, count(*) OVER (PARTITION BY country_code) AS survey_rows
    FROM surveys_clean
    WHERE country_code IS NOT NULL
),
unmatched AS (
    SELECT nullif(country_code, '') AS country_code, nullif(country_name, '') AS country_name, count(*) AS series_rows
    FROM raw_indicators
    ANTI JOIN spellings ON code = country_code
    GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT
        unmatched.*, code, survey_rows,
        CASE
            WHEN nullif(lower(trim(code, ' ')), '') = lower(trim(country_code, ' ')) THEN 'code'
            WHEN code IS NOT NULL THEN 'name'
            ELSE 'none'
        END AS basis
    FROM unmatched
    LEFT JOIN spellings
        ON nullif(lower(trim(code, ' ')), '') = lower(trim(country_code, ' '))
        OR nullif(lower(trim(name, ' ')), '') = lower(trim(country_name, ' '))
    QUALIFY basis = min(basis) OVER (PARTITION BY country_code, country_name)
)
SELECT
    country_code, country_name, series_rows, basis,
    count(code) AS candidate_count,
    first(code ORDER BY survey_rows DESC, code) AS matched_code
FROM candidates
GROUP BY ALL
