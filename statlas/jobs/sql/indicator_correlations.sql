-- The correlation of every two indicators over the country-years that have both.
-- uses: observations
WITH measured AS (
    SELECT
        a.indicator_code AS indicator_a,
        b.indicator_code AS indicator_b,
        count(*) AS pair_count,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM observations AS a
    JOIN observations AS b USING (country_code, year)
    WHERE a.indicator_code < b.indicator_code
    GROUP BY ALL
),
listed AS (
    SELECT indicator_code AS indicator_a, unnest(later_codes) AS indicator_b
    FROM (
        SELECT *, list(indicator_code) OVER later AS later_codes
        FROM indicator_catalog
        WINDOW later AS (ORDER BY indicator_code ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
)
SELECT indicator_a, indicator_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM listed
LEFT JOIN measured USING (indicator_a, indicator_b)
