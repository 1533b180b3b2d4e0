-- Each survey row with every rule that it breaks.
-- uses: surveys_clean
WITH checked AS (
    SELECT
        cleaned.*,
        if(isnan(raw_surveys.survey_year), NULL, raw_surveys.survey_year) AS given_year,
        if(isnan(raw_surveys.reporting_pop), NULL, raw_surveys.reporting_pop) AS given_population
    FROM (SELECT *, list_value(*COLUMNS('^decile')) AS shares FROM surveys_clean) AS cleaned
    JOIN raw_surveys USING (row_id)
),
verdicts AS (
    SELECT row_id, unnest([
        if(given_year IS NULL, 'missing_year', NULL),
        if(given_population IS NULL, 'missing_population', NULL),
        if(country_code || survey_acronym || survey_coverage || reporting_level IS NULL, 'incomplete_key', NULL),
        if(gini < 0 OR gini > 1, 'gini_range', NULL),
        if(least(headcount, poverty_gap, poverty_severity) < 0
            OR greatest(headcount, poverty_gap, poverty_severity) > 1, 'poverty_range', NULL),
        if(decile1 <= 0, 'bottom_decile', NULL),
        if(list_count(shares) BETWEEN 1 AND 9, 'partial_deciles', NULL),
        if(list_count(shares) = 10 AND abs(list_sum(shares) - 1) > 0.01, 'decile_sum', NULL),
        if(list_count(shares) = 10 AND shares != list_sort(shares), 'decile_order', NULL)
    ]) AS rule, country_code
    FROM checked
)
SELECT * FROM verdicts WHERE rule IS NOT NULL
