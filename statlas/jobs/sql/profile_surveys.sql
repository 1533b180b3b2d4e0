-- Exact statistics of each column of the cleaned surveys.
-- uses: surveys_clean
WITH cells AS (
    SELECT column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM surveys_clean)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
types AS (
    SELECT
        column_name,
        CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END AS column_type
    FROM (SELECT DISTINCT typeof(COLUMNS(*)) FROM surveys_clean) UNPIVOT (kind FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT
        *,
        if(column_type = 'string', cell, NULL) AS text,
        if(column_type != 'string', try_cast(cell AS DOUBLE), NULL) AS number
    FROM cells
    JOIN types USING (column_name)
)
SELECT
    column_name,
    column_type,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    if(column_type = 'double', count(DISTINCT number), count(DISTINCT cell)) AS distinct_count,
    min(text) AS min_text,
    max(text) AS max_text,
    min(number) AS min_number,
    max(number) AS max_number,
    avg(number) AS avg,
    stddev_samp(number) AS std,
    quantile_cont(number, 0.25) AS q25,
    quantile_cont(number, 0.5) AS q50,
    quantile_cont(number, 0.75) AS q75
FROM typed
GROUP BY column_name, column_type
