WITH site_sizes AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, sum(block_bytes)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
), valid_files AS (
    SELECT f.*, d_dataset
    FROM catalog_files f
    JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
    JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    WHERE dataset_access_type = 'VALID'
), catalogued AS (
    SELECT string_split(d_dataset, '/')[3] AS campaign, sum(f_file_size)::BIGINT AS catalog_size
    FROM valid_files
    GROUP BY ALL
), replicated AS (
    SELECT campaign, sum(size)::BIGINT AS replica_size FROM site_sizes GROUP BY ALL
), matrix AS (
    SELECT campaign, site, coalesce(size, 0) AS size
    FROM (SELECT campaign, unnest((SELECT list(DISTINCT site) FROM site_sizes)) AS site FROM site_sizes GROUP BY 1)
    LEFT JOIN site_sizes USING (campaign, site)
), contest AS (
    SELECT campaign, count(*) FILTER (size <> 0)::INTEGER AS sites,
           list(size ORDER BY size DESC, site) AS sizes, list(site ORDER BY size DESC, site) AS names
    FROM matrix
    GROUP BY campaign
)
SELECT campaign, replica_size, catalog_size, sites,
       sizes[1] AS mss, names[1] AS mss_name, sizes[2] AS second_mss, names[2] AS second_mss_name,
       row_number() OVER (ORDER BY catalog_size DESC NULLS LAST, campaign)::INTEGER AS position
FROM catalogued JOIN replicated USING (campaign) JOIN contest USING (campaign)
QUALIFY position <= 100
