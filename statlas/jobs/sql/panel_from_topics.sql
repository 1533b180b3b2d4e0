-- The panel as outer joins of all seven topics.
-- uses: merge_topic_tables, life_expectancy_wide, population_wide, country_geography
SELECT year, country_geography.*, merged.* EXCLUDE (year, country_code)
FROM (
    FROM merge_topic_tables
    FULL JOIN life_expectancy_wide USING (year, country_code)
    FULL JOIN population_wide USING (year, country_code)
) AS merged
JOIN country_geography USING (country_code)
