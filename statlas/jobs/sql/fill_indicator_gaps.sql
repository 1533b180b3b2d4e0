-- The observations, and the years between them on straight lines.
-- uses: indicator_changes
SELECT country_code, indicator_code, year, value, false AS is_filled
FROM indicator_changes
UNION ALL
SELECT
    country_code, indicator_code, gap::INTEGER,
    prev_value + abs_change * (gap - prev_year) / (year - prev_year), true
FROM (SELECT *, unnest(range(prev_year + 1, year)) AS gap FROM indicator_changes)
