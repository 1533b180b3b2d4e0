-- The complete survey keys that several rows share.
-- uses: surveys_clean
SELECT
    country_code, survey_year, survey_acronym, survey_coverage, reporting_level,
    count(*) AS row_count,
    count(DISTINCT welfare_type) AS welfare_types,
    count(DISTINCT poverty_line) AS poverty_lines,
    greatest(
        count(DISTINCT decile1), count(DISTINCT decile2), count(DISTINCT decile3), count(DISTINCT decile4),
        count(DISTINCT decile5), count(DISTINCT decile6), count(DISTINCT decile7), count(DISTINCT decile8),
        count(DISTINCT decile9), count(DISTINCT decile10)
    ) > 1 AS deciles_differ
FROM surveys_clean
WHERE country_code IS NOT NULL AND survey_year IS NOT NULL AND survey_acronym IS NOT NULL
    AND survey_coverage IS NOT NULL AND reporting_level IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
