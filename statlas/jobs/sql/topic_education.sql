-- The education measures per country and year.
-- uses: observations
SELECT
    year, country_code,
    max(value) FILTER (measure = 'preprim_enrol') AS preprim_enrol,
    max(value) FILTER (measure = 'prim_enrol') AS prim_enrol,
    max(value) FILTER (measure = 'child_out_of_school') AS child_out_of_school,
    max(value) FILTER (measure = 'sec_enrol') AS sec_enrol,
    max(value) FILTER (measure = 'progression_to_sec') AS progression_to_sec,
    max(value) FILTER (measure = 'terti_enrol') AS terti_enrol,
    max(value) FILTER (measure = 'expenditure') AS expenditure
FROM observations
WHERE topic = 'education'
GROUP BY ALL
