-- The country-year panel.
-- uses: observations, country_geography
SELECT year, country_geography.*, measures.* EXCLUDE (year, country_code)
FROM (SELECT year, country_code, measure, value FROM observations) PIVOT (
    max(value) FOR measure IN (
        'pop_density', 'net_migration', 'birth_rate', 'death_rate', 'rural_pop', 'urban_pop', 'tax_revenue',
        'inflation', 'gdp', 'preprim_enrol', 'prim_enrol', 'child_out_of_school', 'sec_enrol',
        'progression_to_sec', 'terti_enrol', 'expenditure', 'employers', 'vulnerable_emp', 'child_emp',
        'part_time', 'labor_force_fem', 'labor_force_total', 'unemp', 'hospital_beds', 'physicians',
        'expenditure_health', 'life_expectancy_female', 'life_expectancy_male', 'pop_0_14_female',
        'pop_0_14_male', 'pop_15_64_female', 'pop_15_64_male', 'pop_65_plus_female', 'pop_65_plus_male'
    )
) AS measures
JOIN country_geography USING (country_code)
