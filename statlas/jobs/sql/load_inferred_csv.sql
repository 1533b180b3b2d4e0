-- Control totals of both deliveries, loaded with the columns of all their files and inferred types.
-- uses: csv_cells
WITH headers AS (
    SELECT source, file_name, width, ordinal, coalesce(nullif(field, ''), 'column' || (ordinal - 1)) AS name
    FROM csv_cells
    WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY source, file_name, lower(name) ORDER BY ordinal) = 1
),
cells AS (
    FROM headers
    LEFT JOIN (FROM csv_cells WHERE line_no != 1) USING (source, file_name, width, ordinal)
),
described AS (
    SELECT
        source,
        min((file_name, ordinal)) AS first_met,
        first(name ORDER BY file_name, ordinal) AS column_name,
        CASE
            WHEN bool_and(nullif(kind, 'missing') IN ('int', 'bigint')) THEN 'bigint'
            WHEN bool_and(nullif(kind, 'missing') IN ('int', 'bigint', 'double')) THEN 'double'
            WHEN bool_and(nullif(kind, 'missing') = 'boolean') THEN 'boolean'
            ELSE 'string'
        END AS column_type,
        count(field) FILTER (ordinal = 1) AS lines_begun,
        count(nullif(field, '')) AS texts,
        count(nullif(kind, 'missing')) AS typed_values,
        sum(try_cast(field AS DOUBLE)) FILTER (kind != 'missing') AS total
    FROM cells
    GROUP BY source, lower(name)
)
SELECT
    source[:-2] || '_delivery' AS table_name,
    column_name,
    (row_number() OVER (PARTITION BY source ORDER BY first_met))::INTEGER AS ordinal,
    column_type,
    (sum(lines_begun) OVER (PARTITION BY source))::BIGINT AS row_count,
    if(column_type = 'string', texts, typed_values) AS filled_count,
    if(column_type IN ('bigint', 'double'), total, NULL) AS total
FROM described
