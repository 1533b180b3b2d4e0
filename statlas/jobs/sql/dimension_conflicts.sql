-- Every variant of the codes whose rows disagree.
-- uses: surveys_clean
WITH claims AS (
    SELECT 'country_name' AS mapping, country_code AS code, country_name AS variant, row_id FROM surveys_clean
    UNION ALL
    SELECT 'country_region', country_code, region_code, row_id FROM surveys_clean
    UNION ALL
    SELECT 'region_name', region_code, region_name, row_id FROM surveys_clean
),
variants AS (
    SELECT mapping, code, variant, count(*) AS row_count, min(row_id) AS first_row_id
    FROM claims
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_row_id = min(first_row_id) OVER same_code AS is_kept
FROM variants
WINDOW same_code AS (PARTITION BY mapping, code)
QUALIFY count(*) OVER same_code > 1
