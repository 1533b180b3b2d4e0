-- The cells of the catalogued series.
-- uses: indicator_cells
SELECT *
FROM indicator_cells
WHERE indicator_code IN (SELECT indicator_code FROM indicator_catalog)
