-- Each country's latest complete national distribution, as ten groups of people.
-- uses: surveys_clean, country_geography
WITH latest AS (
    SELECT country_code, reporting_pop, reporting_pce, list_value(*COLUMNS('^decile')) AS shares
    FROM surveys_clean
    WHERE reporting_level = 'national' AND survey_year IS NOT NULL AND COLUMNS('^(decile|reporting_p)') > 0
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY survey_year DESC, row_id DESC) = 1
)
SELECT region_name, country_code, reporting_pop, 10 * unnest(shares) * reporting_pce AS consumption
FROM latest
JOIN country_geography USING (country_code)
