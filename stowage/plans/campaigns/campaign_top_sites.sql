WITH site_sizes AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, sum(block_bytes)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
), contest AS (
    SELECT campaign, count(*) FILTER (size <> 0)::INTEGER AS sites,
           list(site ORDER BY size DESC, site) FILTER (size <> 0) AS names,
           list(size ORDER BY size DESC, site) FILTER (size <> 0) AS sizes
    FROM site_sizes
    GROUP BY campaign
)
SELECT campaign, sites, names[1] AS mss_name, sizes[1] AS mss, names[2] AS second_mss_name, sizes[2] AS second_mss
FROM contest
