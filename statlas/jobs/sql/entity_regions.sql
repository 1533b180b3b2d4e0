-- Each region code with the name on its first row.
-- uses: surveys_clean
SELECT region_code, region_name
FROM surveys_clean
QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY row_id) = 1
