-- The observations after the usable revisions that were published by the start of July 2025.
-- uses: observations, observation_history
WITH in_force AS (
    SELECT country_code, indicator_code, year, value, revision_id
    FROM observation_history
    SEMI JOIN raw_surveys USING (country_code)
    SEMI JOIN indicator_catalog USING (indicator_code)
    WHERE valid_from <= '2025-07-01 00:00:00+00' AND (valid_to > '2025-07-01 00:00:00+00' OR valid_to IS NULL)
)
SELECT * FROM in_force WHERE value IS NOT NULL
UNION ALL
SELECT country_code, indicator_code, year, value, NULL
FROM observations
ANTI JOIN in_force USING (country_code, indicator_code, year)
