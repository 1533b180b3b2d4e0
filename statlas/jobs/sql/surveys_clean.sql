-- The survey extract with blanks as null, whole years and populations, and no unused columns.
SELECT
    row_id,
    nullif(region_name, '') AS region_name,
    nullif(region_code, '') AS region_code,
    nullif(country_name, '') AS country_name,
    nullif(country_code, '') AS country_code,
    nullif(reporting_level, '') AS reporting_level,
    nullif(survey_acronym, '') AS survey_acronym,
    nullif(survey_coverage, '') AS survey_coverage,
    try_cast(trunc(survey_year) AS INTEGER) AS survey_year,
    nullif(welfare_type, '') AS welfare_type,
    survey_comparability,
    nullif(comparable_spell, '') AS comparable_spell,
    if(isnan(poverty_line), NULL, poverty_line) AS poverty_line,
    if(isnan(headcount), NULL, headcount) AS headcount,
    if(isnan(poverty_gap), NULL, poverty_gap) AS poverty_gap,
    if(isnan(poverty_severity), NULL, poverty_severity) AS poverty_severity,
    if(isnan(gini), NULL, gini) AS gini,
    if(isnan(decile1), NULL, decile1) AS decile1,
    if(isnan(decile2), NULL, decile2) AS decile2,
    if(isnan(decile3), NULL, decile3) AS decile3,
    if(isnan(decile4), NULL, decile4) AS decile4,
    if(isnan(decile5), NULL, decile5) AS decile5,
    if(isnan(decile6), NULL, decile6) AS decile6,
    if(isnan(decile7), NULL, decile7) AS decile7,
    if(isnan(decile8), NULL, decile8) AS decile8,
    if(isnan(decile9), NULL, decile9) AS decile9,
    if(isnan(decile10), NULL, decile10) AS decile10,
    try_cast(trunc(reporting_pop) AS BIGINT) AS reporting_pop,
    if(isnan(reporting_pce), NULL, reporting_pce) AS reporting_pce,
    nullif(distribution_type, '') AS distribution_type,
    if(isnan(spl), NULL, spl) AS spl
FROM raw_surveys
