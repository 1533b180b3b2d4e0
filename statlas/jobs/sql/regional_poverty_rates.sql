-- Poverty per region, year and line from each country's most recent survey.
-- uses: surveys_clean, country_geography
WITH standing AS (
    SELECT country_code, poverty_line, year::INTEGER AS year, headcount, reporting_pop
    FROM (SELECT *, unnest(range(2000, 2024)) AS year FROM surveys_clean)
    WHERE reporting_level = 'national' AND reporting_pop > 0 AND poverty_line IS NOT NULL AND headcount IS NOT NULL
        AND survey_year BETWEEN year - 5 AND year
    QUALIFY row_number() OVER (PARTITION BY country_code, poverty_line, year ORDER BY survey_year DESC, row_id DESC) = 1
)
SELECT
    region_name, year, poverty_line,
    count(*) AS country_count,
    sum(reporting_pop)::BIGINT AS population,
    sum(headcount * reporting_pop) AS poor_people,
    poor_people / population AS poverty_rate
FROM standing
JOIN country_geography USING (country_code)
GROUP BY region_name, year, poverty_line
