-- The open version of every revised cell.
-- uses: observation_history
SELECT
    country_code, indicator_code, year, revision_id, valid_from AS published_at, withdrawn, value,
    version_no::BIGINT AS revision_count
FROM observation_history
WHERE valid_to IS NULL
