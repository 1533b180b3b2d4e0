-- Every in-scope value with its topic.
-- uses: indicators_in_scope
SELECT country_code, indicator_code, topic, year, value
FROM indicators_in_scope
JOIN indicator_catalog USING (indicator_code)
WHERE value IS NOT NULL
