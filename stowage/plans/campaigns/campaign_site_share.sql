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
    SELECT string_split(d_dataset, '/')[3] AS campaign, coalesce(sum(f_file_size), 0)::BIGINT AS catalog_size
    FROM valid_files
    WHERE campaign IS NOT NULL
    GROUP BY ALL
), replicated AS (
    SELECT campaign, coalesce(sum(size), 0)::BIGINT AS replica_size FROM site_sizes GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ranking ORDER BY if(ranking = 'catalog', catalog_size, replica_size) DESC, campaign
    )::INTEGER AS position
    FROM (SELECT *, unnest(['catalog', 'replica']) AS ranking FROM catalogued JOIN replicated USING (campaign))
)
SELECT ranking, campaign, site, position, size, size / replica_size AS share
FROM ranked JOIN site_sizes USING (campaign)
WHERE position <= 6 AND size::HUGEINT * 100 > replica_size
