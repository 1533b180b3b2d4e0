-- The year cells of the accepted indicator lines.
-- uses: csv_accepted_lines, csv_year_columns
SELECT
    file_name,
    line_no,
    nullif(fields[1], '') AS country_name,
    nullif(fields[2], '') AS country_code,
    nullif(fields[3], '') AS indicator_name,
    nullif(fields[4], '') AS indicator_code,
    year,
    try_cast(nullif(fields[ordinal], 'NaN') AS DOUBLE) AS value
FROM csv_accepted_lines
JOIN csv_year_columns USING (source, file_name)
