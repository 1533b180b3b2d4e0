-- Every year cell of the indicator extract, with blanks as null.
SELECT
    nullif(country_name, '') AS country_name,
    nullif(country_code, '') AS country_code,
    nullif(indicator_name, '') AS indicator_name,
    nullif(indicator_code, '') AS indicator_code,
    heading[2:]::INTEGER AS year,
    if(isnan(cell), NULL, cell) AS value
FROM raw_indicators UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
