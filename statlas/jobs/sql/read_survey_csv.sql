-- The accepted survey lines as typed rows.
-- uses: csv_accepted_lines
SELECT
    file_name,
    line_no,
    nullif(fields[1], '') AS region_name,
    nullif(fields[2], '') AS region_code,
    nullif(fields[3], '') AS country_name,
    nullif(fields[4], '') AS country_code,
    try_cast(fields[5] AS INTEGER) AS reporting_year,
    nullif(fields[6], '') AS reporting_level,
    nullif(fields[7], '') AS survey_acronym,
    nullif(fields[8], '') AS survey_coverage,
    try_cast(nullif(fields[9], 'NaN') AS DOUBLE) AS survey_year,
    nullif(fields[10], '') AS welfare_type,
    try_cast(fields[11] AS INTEGER) AS survey_comparability,
    nullif(fields[12], '') AS comparable_spell,
    try_cast(nullif(fields[13], 'NaN') AS DOUBLE) AS poverty_line,
    try_cast(nullif(fields[14], 'NaN') AS DOUBLE) AS headcount,
    try_cast(nullif(fields[15], 'NaN') AS DOUBLE) AS poverty_gap,
    try_cast(nullif(fields[16], 'NaN') AS DOUBLE) AS poverty_severity,
    try_cast(nullif(fields[17], 'NaN') AS DOUBLE) AS watts,
    try_cast(nullif(fields[18], 'NaN') AS DOUBLE) AS mld,
    try_cast(nullif(fields[19], 'NaN') AS DOUBLE) AS gini,
    try_cast(nullif(fields[20], 'NaN') AS DOUBLE) AS polarization,
    try_cast(nullif(fields[21], 'NaN') AS DOUBLE) AS decile1,
    try_cast(nullif(fields[22], 'NaN') AS DOUBLE) AS decile2,
    try_cast(nullif(fields[23], 'NaN') AS DOUBLE) AS decile3,
    try_cast(nullif(fields[24], 'NaN') AS DOUBLE) AS decile4,
    try_cast(nullif(fields[25], 'NaN') AS DOUBLE) AS decile5,
    try_cast(nullif(fields[26], 'NaN') AS DOUBLE) AS decile6,
    try_cast(nullif(fields[27], 'NaN') AS DOUBLE) AS decile7,
    try_cast(nullif(fields[28], 'NaN') AS DOUBLE) AS decile8,
    try_cast(nullif(fields[29], 'NaN') AS DOUBLE) AS decile9,
    try_cast(nullif(fields[30], 'NaN') AS DOUBLE) AS decile10,
    try_cast(nullif(fields[31], 'NaN') AS DOUBLE) AS cpi,
    try_cast(nullif(fields[32], 'NaN') AS DOUBLE) AS ppp,
    try_cast(nullif(fields[33], 'NaN') AS DOUBLE) AS reporting_pop,
    try_cast(nullif(fields[34], 'NaN') AS DOUBLE) AS reporting_gdp,
    try_cast(nullif(fields[35], 'NaN') AS DOUBLE) AS reporting_pce,
    try_cast(fields[36] AS BOOLEAN) AS is_interpolated,
    nullif(fields[37], '') AS distribution_type,
    nullif(fields[38], '') AS estimation_type,
    try_cast(nullif(fields[39], 'NaN') AS DOUBLE) AS spl,
    try_cast(nullif(fields[40], 'NaN') AS DOUBLE) AS spr,
    try_cast(nullif(fields[41], 'NaN') AS DOUBLE) AS pg,
    nullif(fields[42], '') AS estimate_type
FROM csv_accepted_lines
WHERE source = 'surveys'
