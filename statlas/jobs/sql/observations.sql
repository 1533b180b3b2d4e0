-- One value per surveyed country, catalogued indicator and year, with its panel column.
-- uses: indicators_in_scope
SELECT
    country_code, indicator_code, year, topic,
    replace(replace(panel_column, '-', '_'), '+', '_plus') AS measure,
    avg(value) AS value
FROM indicators_in_scope
JOIN indicator_catalog USING (indicator_code)
WHERE value IS NOT NULL
GROUP BY ALL
