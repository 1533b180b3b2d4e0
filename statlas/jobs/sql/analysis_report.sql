-- One line for each result row of the five standard analyses, numbered in that analysis' order.
-- uses: regional_trend, regional_inequality, health_spend_risers, decile_ratio_leaders, regional_snapshot_profile
SELECT
    'regional_trend' AS analysis,
    (row_number() OVER (ORDER BY year))::INTEGER AS place,
    region_name AS label, year, average_gdp AS figure
FROM regional_trend
UNION ALL
SELECT
    'regional_inequality',
    (row_number() OVER (ORDER BY average_gini DESC NULLS LAST, region_name))::INTEGER,
    region_name, NULL, average_gini
FROM regional_inequality
UNION ALL
SELECT
    'health_spend_risers',
    (row_number() OVER (ORDER BY expenditure_increase DESC, country_name, year))::INTEGER,
    country_name, year, expenditure_increase
FROM health_spend_risers
UNION ALL
SELECT
    'decile_ratio_leaders',
    (row_number() OVER (ORDER BY top_to_bottom_ratio DESC, country_name, survey_year))::INTEGER,
    country_name, survey_year, top_to_bottom_ratio
FROM decile_ratio_leaders
UNION ALL
SELECT
    'regional_snapshot_profile',
    list_position(
        ['region_name', 'num_countries', 'avg_gdp', 'median_gdp', 'min_female_labor_force', 'max_female_labor_force'],
        column_name
    ),
    column_name, NULL, avg
FROM regional_snapshot_profile
