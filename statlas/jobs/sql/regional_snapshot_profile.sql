-- Statistics of each snapshot column. Engines spell the numbers in min and max differently.
-- uses: regional_snapshot
WITH cells AS (
    SELECT column_name, cell, if(column_name != 'region_name', try_cast(cell AS DOUBLE), NULL) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM regional_snapshot)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    CASE column_name WHEN 'region_name' THEN 'string' WHEN 'num_countries' THEN 'bigint' ELSE 'double' END
        AS column_type,
    coalesce(arg_min(cell, number), min(cell)) AS min,
    coalesce(arg_max(cell, number), max(cell)) AS max,
    count(DISTINCT cell) AS approx_unique,
    avg(number) AS avg,
    stddev_samp(number) AS std,
    quantile_cont(number, 0.25) AS q25,
    quantile_cont(number, 0.5) AS q50,
    quantile_cont(number, 0.75) AS q75,
    count(*) AS count,
    round(100 * avg((cell IS NULL)::INTEGER), 2) AS null_percentage
FROM cells
GROUP BY column_name
