-- The five wide topics as a chain of outer joins.
-- uses: topic_demography, topic_economy, topic_education, topic_employment, topic_health
SELECT *
FROM topic_demography
FULL JOIN topic_economy USING (year, country_code)
FULL JOIN topic_education USING (year, country_code)
FULL JOIN topic_employment USING (year, country_code)
FULL JOIN (SELECT * RENAME (expenditure AS expenditure_health) FROM topic_health) USING (year, country_code)
