-- What each indicator's winning revisions do to the observations.
-- uses: observations, stream_latest_revisions
SELECT
    indicator_code,
    count(*) AS revised_cells,
    count(revised.value) FILTER (original.value IS NULL) AS added,
    count(original.value) FILTER (revised.value IS NULL) AS removed,
    count(*) FILTER (revised.value != original.value) AS changed,
    avg(abs(revised.value / nullif(original.value, 0) - 1)) FILTER (revised.value != original.value)
        AS mean_relative_change
FROM stream_latest_revisions AS revised
SEMI JOIN raw_surveys USING (country_code)
SEMI JOIN indicator_catalog USING (indicator_code)
LEFT JOIN observations AS original USING (country_code, indicator_code, year)
GROUP BY indicator_code
