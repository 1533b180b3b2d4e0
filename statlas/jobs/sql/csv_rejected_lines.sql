-- The data lines with the wrong shape or an unreadable value.
-- uses: csv_year_columns
WITH unreadable AS (
    SELECT DISTINCT source, file_name, line_no, true AS has_bad_value
    FROM csv_cells
    LEFT JOIN csv_year_columns USING (source, file_name, ordinal)
    WHERE kind != 'missing' AND CASE
        WHEN source = 'indicators' THEN year IS NOT NULL AND kind IN ('boolean', 'string')
        WHEN ordinal IN (5, 11) THEN kind != 'int'
        WHEN ordinal = 36 THEN kind != 'boolean'
        WHEN ordinal IN (9, 39, 40, 41) OR ordinal BETWEEN 13 AND 35 THEN kind IN ('boolean', 'string')
    END
),
headers AS (SELECT source, file_name, len(fields) AS width FROM csv_fields WHERE line_no = 1)
SELECT
    source, file_name, line_no,
    CASE
        WHEN (len(fields) = if(source = 'surveys', 42, width)) IS NOT TRUE THEN 'bad_shape'
        WHEN has_bad_value THEN 'bad_value'
    END AS reason,
    line_text
FROM csv_fields
LEFT JOIN headers USING (source, file_name)
LEFT JOIN unreadable USING (source, file_name, line_no)
WHERE line_no != 1 AND reason IS NOT NULL
