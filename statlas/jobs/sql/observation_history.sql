-- Every version of every revised cell with its period of validity.
-- uses: distinct_revisions
SELECT
    revision_id, country_code, indicator_code, year,
    (row_number() OVER versions)::INTEGER AS version_no,
    value, withdrawn,
    published_at AS valid_from,
    lead(published_at) OVER versions AS valid_to
FROM distinct_revisions
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
WINDOW versions AS (PARTITION BY country_code, indicator_code, year ORDER BY published_at, revision_id)
