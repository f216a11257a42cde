WITH valid_files AS (
    SELECT f.*, d_dataset
    FROM catalog_files f
    JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
    JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    WHERE dataset_access_type = 'VALID'
), catalogued_names AS (
    SELECT d_dataset AS dataset_name, coalesce(sum(f_file_size), 0) AS catalog_size
    FROM valid_files
    WHERE inst = 'GLOBAL'
    GROUP BY ALL
), replicated_names AS (
    SELECT dataset_name, coalesce(sum(block_bytes), 0) AS replica_size,
           coalesce(sum(if(NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z'), block_bytes, 0)), 0) AS on_disk
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, string_split(dataset_name, '/')[4] AS tier,
           sum(catalog_size) AS catalog_size, sum(replica_size) AS replica_size, sum(on_disk) AS size_on_disk
    FROM catalogued_names JOIN replicated_names USING (dataset_name)
    WHERE tier IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT *, list_transform([catalog_size, replica_size, size_on_disk], lambda size: concat(
        regexp_replace((((size + 5_000_000_000_000) // 10_000_000_000_000)::BIGINT * 0.01)::VARCHAR, '0$', ''),
        ' - ', ((size::HUGEINT * 10 + (1::BIGINT << 49)) // (1::BIGINT << 50))::BIGINT * 0.1
    )) AS texts,
    ((replica_size::HUGEINT * 200 + catalog_size) // nullif(2::HUGEINT * catalog_size, 0))::BIGINT * 0.01 AS ratio
    FROM pairs
)
SELECT row_number() OVER (ORDER BY catalog_size + replica_size DESC, campaign, tier)::INTEGER AS position,
       campaign, tier,
       '| ' || concat_ws(' | ', campaign, tier, texts[1], texts[2], texts[3], coalesce(ratio::VARCHAR, 'n/a')) || ' |'
       AS line
FROM cells
QUALIFY position <= 20
