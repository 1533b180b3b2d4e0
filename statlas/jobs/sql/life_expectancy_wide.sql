-- Mean life expectancy with a column per gender.
-- uses: topic_life_expectancy
SELECT
    year, country_code,
    avg(value) FILTER (gender = 'female') AS life_expectancy_female,
    avg(value) FILTER (gender = 'male') AS life_expectancy_male
FROM topic_life_expectancy
WHERE value IS NOT NULL
GROUP BY ALL
