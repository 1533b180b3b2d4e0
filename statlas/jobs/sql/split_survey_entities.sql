-- Control totals of the four survey entities.
-- uses: entity_regions, entity_countries, entity_surveys, entity_deciles
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(cell) AS filled_count,
    sum(try_cast(cell AS DOUBLE)) FILTER (column_name NOT IN (
        'region_code', 'region_name', 'country_code', 'country_name', 'welfare_type', 'survey_acronym',
        'comparable_spell', 'distribution_type', 'survey_coverage', 'reporting_level', 'name'
    )) AS total
FROM (
    SELECT 'regions' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM entity_regions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'countries' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM entity_countries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'surveys' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM entity_surveys)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deciles' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM entity_deciles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name
