-- Every population cell with its age band and gender.
-- uses: indicators_in_scope
SELECT
    year,
    country_code,
    CASE split_part(indicator_code, '.', 3) WHEN '0014' THEN '0-14' WHEN '1564' THEN '15-64' ELSE '65+' END AS pop_ages,
    if(indicator_code LIKE '%.FE.IN', 'female', 'male') AS gender,
    value AS number
FROM indicators_in_scope
WHERE indicator_code LIKE 'SP.POP.%'
