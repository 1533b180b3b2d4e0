-- The catalogued cells of the countries that have a survey.
-- uses: indicators_long
SELECT *
FROM indicators_long
WHERE country_code IN (SELECT country_code FROM raw_surveys)
