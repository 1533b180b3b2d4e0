-- Countries, panel rows and survey rows per region, for the countries that are in both tables.
-- uses: country_indicators, poverty_surveys
SELECT
    region_code,
    region_name,
    count(DISTINCT country_code) AS country_count,
    count(*) FILTER (is_panel) AS panel_rows,
    count(*) FILTER (NOT is_panel) AS survey_rows
FROM (
    SELECT region_code, region_name, country_code, true AS is_panel FROM country_indicators
    UNION ALL
    SELECT region_code, region_name, country_code, false
    FROM poverty_surveys
    SEMI JOIN country_indicators USING (country_code)
)
WHERE region_code IS NOT NULL
GROUP BY ALL
