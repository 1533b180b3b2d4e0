-- Every reported series with the geography of its country.
-- uses: country_geography
SELECT
    nullif(series.country_code, '') AS country_code,
    place.country_name, place.region_code, place.region_name,
    nullif(series.indicator_code, '') AS indicator_code,
    nullif(series.country_name, '') AS source_name
FROM raw_indicators AS series
LEFT JOIN country_geography AS place ON place.country_code = series.country_code
