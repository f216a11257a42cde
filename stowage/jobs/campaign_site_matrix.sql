WITH site_sizes AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, sum(block_bytes)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
), matrix AS (
    SELECT campaign, site, coalesce(size, 0) AS size
    FROM (SELECT campaign, unnest((SELECT list(DISTINCT site) FROM site_sizes)) AS site FROM site_sizes GROUP BY 1)
    LEFT JOIN site_sizes USING (campaign, site)
)
SELECT campaign, list(size ORDER BY site) AS sizes, sum(size)::BIGINT AS total
FROM matrix
GROUP BY campaign
