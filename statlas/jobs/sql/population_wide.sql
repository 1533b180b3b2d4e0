-- Mean population with a column per age band and gender.
-- uses: topic_population
SELECT
    year, country_code,
    avg(number) FILTER (pop_ages = '0-14' AND gender = 'female') AS pop_0_14_female,
    avg(number) FILTER (pop_ages = '0-14' AND gender = 'male') AS pop_0_14_male,
    avg(number) FILTER (pop_ages = '15-64' AND gender = 'female') AS pop_15_64_female,
    avg(number) FILTER (pop_ages = '15-64' AND gender = 'male') AS pop_15_64_male,
    avg(number) FILTER (pop_ages = '65+' AND gender = 'female') AS pop_65_plus_female,
    avg(number) FILTER (pop_ages = '65+' AND gender = 'male') AS pop_65_plus_male
FROM topic_population
WHERE number IS NOT NULL
GROUP BY ALL
