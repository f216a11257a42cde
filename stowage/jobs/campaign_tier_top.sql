WITH valid_files AS (
    SELECT f.*, d_dataset
    FROM catalog_files f
    JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
    JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    WHERE dataset_access_type = 'VALID'
), catalogued_names AS (
    SELECT d_dataset AS dataset_name, sum(f_file_size) AS catalog_size
    FROM valid_files
    WHERE inst = 'GLOBAL'
    GROUP BY ALL
), replicated_names AS (
    SELECT dataset_name, sum(block_bytes) AS replica_size,
           sum(if(NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z'), block_bytes, 0)) AS on_disk
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, string_split(dataset_name, '/')[4] AS tier,
           sum(catalog_size) AS catalog_size, sum(replica_size) AS replica_size, sum(on_disk) AS size_on_disk
    FROM catalogued_names JOIN replicated_names USING (dataset_name)
    WHERE tier IS NOT NULL
    GROUP BY ALL
)
SELECT campaign, tier, catalog_size::BIGINT AS catalog_size, replica_size::BIGINT AS replica_size,
       size_on_disk::BIGINT AS size_on_disk,
       row_number() OVER (ORDER BY catalog_size + replica_size DESC NULLS LAST, campaign, tier)::INTEGER AS position
FROM pairs
QUALIFY position <= 100
