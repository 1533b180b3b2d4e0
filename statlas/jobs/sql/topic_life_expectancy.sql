-- Every life expectancy cell with its gender.
-- uses: indicators_in_scope
SELECT year, country_code, if(indicator_code LIKE '%.FE.IN', 'female', 'male') AS gender, value
FROM indicators_in_scope
WHERE indicator_code LIKE 'SP.DYN.LE00.%'
