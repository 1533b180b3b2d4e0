-- The cells that the indicator delivery adds, changes or removes.
-- uses: indicator_cells, read_indicator_csv
WITH old AS (
    SELECT country_code, indicator_code, year, avg(value) FILTER (isfinite(value)) AS old_value
    FROM indicator_cells
    GROUP BY ALL
),
new AS (
    SELECT country_code, indicator_code, year, avg(value) FILTER (isfinite(value)) AS new_value
    FROM read_indicator_csv
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    country_code, indicator_code, year,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_value, new_value
FROM new
LEFT JOIN old USING (country_code, indicator_code, year)
WHERE (old_value IS NULL) != (new_value IS NULL) OR abs(new_value - old_value) > 1e-9 * greatest(1, abs(old_value))
