-- The observations after each cell's latest usable revision.
-- uses: observations, stream_latest_revisions
WITH winners AS (
    SELECT country_code, indicator_code, year, value, revision_id
    FROM stream_latest_revisions
    SEMI JOIN raw_surveys USING (country_code)
    SEMI JOIN indicator_catalog USING (indicator_code)
)
SELECT * FROM winners WHERE value IS NOT NULL
UNION ALL
SELECT country_code, indicator_code, year, value, NULL
FROM observations
ANTI JOIN winners USING (country_code, indicator_code, year)
