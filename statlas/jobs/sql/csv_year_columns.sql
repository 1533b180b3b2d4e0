-- The position and year of the year columns of each indicator file.
-- uses: csv_cells
SELECT source, file_name, ordinal, try_cast(field AS INTEGER) AS year
FROM csv_cells
WHERE source = 'indicators' AND line_no = 1 AND ordinal > 4 AND regexp_full_match(field, '[0-9]{4}')
