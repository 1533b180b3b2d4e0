-- The narrowest type that fits all values under each file's header fields.
-- uses: csv_cells
SELECT
    source, file_name, ordinal::INTEGER AS ordinal,
    nullif(header.field, '') AS column_name,
    CASE
        WHEN bool_and(cell.kind IN ('int', 'bigint')) THEN 'bigint'
        WHEN bool_and(cell.kind IN ('int', 'bigint', 'double')) THEN 'double'
        WHEN bool_and(cell.kind = 'boolean') THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell.kind) AS value_count
FROM (SELECT * FROM csv_cells WHERE line_no = 1) AS header
LEFT JOIN (SELECT * FROM csv_cells WHERE line_no != 1 AND kind != 'missing') AS cell
    USING (source, file_name, width, ordinal)
GROUP BY ALL
