-- What each country has in the two sources.
-- uses: indicators_long
WITH counted AS (
    SELECT
        country_code,
        (SELECT count(*) FROM raw_surveys WHERE country_code = known.country_code) AS survey_rows,
        (
            SELECT count(*) FROM raw_indicators JOIN indicator_catalog USING (indicator_code)
            WHERE country_code = known.country_code
        ) AS series_rows,
        (
            SELECT count(DISTINCT year) FROM indicators_long
            WHERE country_code = known.country_code AND value IS NOT NULL
        ) AS observed_years
    FROM (SELECT country_code FROM raw_surveys UNION SELECT country_code FROM raw_indicators) AS known
    WHERE country_code != ''
)
SELECT
    *,
    CASE
        WHEN survey_rows = 0 THEN 'no_survey'
        WHEN observed_years = 0 THEN 'no_indicators'
        ELSE 'in_panel'
    END AS status
FROM counted
