-- Each revision once, with blanks as null and no value if it is withdrawn.
SELECT DISTINCT
    revision_id,
    nullif(country_code, '') AS country_code,
    nullif(indicator_code, '') AS indicator_code,
    obs_year AS year,
    if(withdrawn OR isnan(obs_value), NULL, obs_value) AS value,
    withdrawn, published_at, received_at
FROM indicator_revisions
