-- The economy measures per country and year.
-- uses: observations
SELECT
    year, country_code,
    max(value) FILTER (measure = 'tax_revenue') AS tax_revenue,
    max(value) FILTER (measure = 'inflation') AS inflation,
    max(value) FILTER (measure = 'gdp') AS gdp
FROM observations
WHERE topic = 'economy'
GROUP BY ALL
