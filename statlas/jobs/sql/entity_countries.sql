-- Each country code with the region and name on its first row.
-- uses: surveys_clean
SELECT region_code, country_name, country_code
FROM surveys_clean
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY row_id) = 1
