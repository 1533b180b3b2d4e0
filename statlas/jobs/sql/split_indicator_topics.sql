-- Control totals of the seven topic tables.
-- uses: topic_demography, topic_economy, topic_education, topic_employment, topic_health
-- uses: topic_life_expectancy, topic_population
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(cell) AS filled_count,
    sum(try_cast(cell AS DOUBLE)) FILTER (column_name NOT IN (
        'country_code', 'gender', 'pop_ages'
    )) AS total
FROM (
    SELECT 'demography' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_demography)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'economy' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_economy)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'education' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_education)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employment' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_employment)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'health' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_health)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'life_expectancy' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_life_expectancy)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'population' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM topic_population)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name
