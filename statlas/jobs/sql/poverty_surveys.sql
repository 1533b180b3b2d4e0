-- Every estimate with its geography and the mean deciles of its survey key.
-- uses: entity_surveys, deciles_wide, country_geography
SELECT
    estimate.country_code, estimate.survey_year, country_name, region_code, region_name,
    estimate.* EXCLUDE (country_code, survey_year),
    COLUMNS('^decile')
FROM entity_surveys AS estimate
LEFT JOIN deciles_wide USING (country_code, survey_year, survey_acronym, survey_coverage, reporting_level)
LEFT JOIN country_geography USING (country_code)
