WITH site_sizes AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, sum(block_bytes)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
)
SELECT site, count(*) AS campaign_count, row_number() OVER (ORDER BY count(*) DESC, site)::INTEGER AS position
FROM site_sizes
GROUP BY site
QUALIFY position <= 100
