-- Inequality measures from the Lorenz curve of each survey key.
-- uses: deciles_wide
WITH curves AS (
    SELECT *, [coalesce(list_sum(deciles[:k]), 0) / list_sum(deciles) FOR k IN range(11)] AS lorenz
    FROM (SELECT *, list_value(*COLUMNS('^decile')) AS deciles FROM deciles_wide WHERE COLUMNS('^decile') >= 0)
    WHERE list_sum(deciles) > 0
)
SELECT
    country_code, survey_year, survey_acronym, survey_coverage, reporting_level,
    lorenz[5] AS bottom40_share,
    decile10 / list_sum(deciles) AS top10_share,
    top10_share / nullif(bottom40_share, 0) AS top10_to_bottom40,
    1 - list_sum([lorenz[k] + lorenz[k + 1] FOR k IN range(1, 11)]) / 10 AS lorenz_gini
FROM curves
