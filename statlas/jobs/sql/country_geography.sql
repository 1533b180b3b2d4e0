-- The surveyed countries with their name and region.
-- uses: entity_countries, entity_regions
SELECT country_code, country_name, region_code, region_name
FROM entity_countries
LEFT JOIN entity_regions USING (region_code)
WHERE country_code IS NOT NULL
