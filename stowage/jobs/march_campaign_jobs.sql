WITH site_sizes AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, sum(block_bytes)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-03-01' AND node_name IS NOT NULL AND campaign IS NOT NULL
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
), catalogued_names AS (
    SELECT d_dataset AS dataset_name, sum(f_file_size) AS catalog_size
    FROM valid_files
    WHERE inst = 'GLOBAL'
    GROUP BY ALL
), replicated_names AS (
    SELECT dataset_name, sum(block_bytes) AS replica_size,
           sum(if(NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z'), block_bytes, 0)) AS on_disk
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-03-01' AND node_name IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, string_split(dataset_name, '/')[4] AS tier,
           sum(catalog_size) AS catalog_size, sum(replica_size) AS replica_size, sum(on_disk) AS size_on_disk
    FROM catalogued_names JOIN replicated_names USING (dataset_name)
    WHERE tier IS NOT NULL
    GROUP BY ALL
), measures AS (
    SELECT 'by_replica' AS output, replica_size AS measure FROM catalogued JOIN replicated USING (campaign)
    UNION ALL
    SELECT 'by_catalog', catalog_size FROM catalogued JOIN replicated USING (campaign)
    UNION ALL
    SELECT 'site_campaign_count', count(*) FROM site_sizes GROUP BY site
    UNION ALL
    SELECT 'campaign_tier', catalog_size + replica_size FROM pairs
), written AS (
    SELECT *, row_number() OVER (PARTITION BY output ORDER BY measure DESC NULLS LAST) AS position
    FROM measures
    QUALIFY position <= 100
)
SELECT output, count(position) AS row_count, coalesce(sum(measure), 0)::BIGINT AS total
FROM (VALUES ('by_replica'), ('by_catalog'), ('site_campaign_count'), ('campaign_tier')) outputs(output)
LEFT JOIN written USING (output)
GROUP BY ALL
