-- The observations with the name and region of their country.
-- uses: observations, country_geography
SELECT *
FROM observations
JOIN country_geography USING (country_code)
