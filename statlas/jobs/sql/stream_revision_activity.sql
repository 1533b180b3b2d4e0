-- Revisions, withdrawals and late arrivals per UTC release day and topic.
-- uses: distinct_revisions
SELECT
    make_timestamp(epoch_us(published_at))::DATE AS release_day,
    coalesce(indicator_catalog.topic, 'unknown') AS topic,
    count(*) AS revision_count,
    count(*) FILTER (withdrawn) AS withdrawn_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS late_count
FROM distinct_revisions
LEFT JOIN indicator_catalog USING (indicator_code)
GROUP BY ALL
