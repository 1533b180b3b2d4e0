-- Each series' least-squares line after 2010, at its last year and at 2030.
-- uses: observations
SELECT
    country_code,
    indicator_code,
    count(*) AS obs_count,
    max(year) AS last_year,
    regr_intercept(value, year - 2030) + regr_slope(value, year) * (max(year) - 2030) AS trend_last,
    regr_intercept(value, year - 2030) AS forecast_2030
FROM observations
WHERE year > 2010
GROUP BY country_code, indicator_code
HAVING count(*) >= 5
