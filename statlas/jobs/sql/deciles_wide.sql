-- The mean of each decile per complete survey key.
-- uses: entity_deciles
SELECT
    country_code, survey_year, survey_acronym, survey_coverage, reporting_level,
    avg(value) FILTER (name = 'decile1') AS decile1,
    avg(value) FILTER (name = 'decile2') AS decile2,
    avg(value) FILTER (name = 'decile3') AS decile3,
    avg(value) FILTER (name = 'decile4') AS decile4,
    avg(value) FILTER (name = 'decile5') AS decile5,
    avg(value) FILTER (name = 'decile6') AS decile6,
    avg(value) FILTER (name = 'decile7') AS decile7,
    avg(value) FILTER (name = 'decile8') AS decile8,
    avg(value) FILTER (name = 'decile9') AS decile9,
    avg(value) FILTER (name = 'decile10') AS decile10
FROM entity_deciles
WHERE country_code IS NOT NULL AND survey_year IS NOT NULL AND survey_acronym IS NOT NULL
    AND survey_coverage IS NOT NULL AND reporting_level IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
