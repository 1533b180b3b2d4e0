-- Every field of every CSV line with its position and the narrowest kind of value that it is.
-- uses: csv_fields
SELECT
    *,
    CASE
        WHEN field IN ('', 'NA', 'NaN') THEN 'missing'
        WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL THEN 'int'
        WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
        WHEN lower(field) IN ('true', 'false') THEN 'boolean'
        ELSE 'string'
    END AS kind
FROM (
    SELECT
        source, file_name, line_no,
        len(fields) AS width, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS field
    FROM csv_fields
)
