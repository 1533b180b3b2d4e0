-- The employment measures per country and year.
-- uses: observations
SELECT
    year, country_code,
    max(value) FILTER (measure = 'employers') AS employers,
    max(value) FILTER (measure = 'vulnerable_emp') AS vulnerable_emp,
    max(value) FILTER (measure = 'child_emp') AS child_emp,
    max(value) FILTER (measure = 'part_time') AS part_time,
    max(value) FILTER (measure = 'labor_force_fem') AS labor_force_fem,
    max(value) FILTER (measure = 'labor_force_total') AS labor_force_total,
    max(value) FILTER (measure = 'unemp') AS unemp
FROM observations
WHERE topic = 'employment'
GROUP BY ALL
