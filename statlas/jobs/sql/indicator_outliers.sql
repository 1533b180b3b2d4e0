-- The observations with a modified z-score beyond 3.5 in their series.
-- uses: observations
WITH centred AS (
    SELECT country_code, indicator_code, year, value, median(value) OVER series AS series_median
    FROM observations
    WINDOW series AS (PARTITION BY country_code, indicator_code)
    QUALIFY count(*) OVER series >= 8
),
scaled AS (
    SELECT *, median(abs(value - series_median)) OVER (PARTITION BY country_code, indicator_code) AS series_mad
    FROM centred
)
SELECT *, 0.6745 * (value - series_median) / series_mad AS score
FROM scaled
WHERE series_mad >= 1e-9 AND abs(score) > 3.5
