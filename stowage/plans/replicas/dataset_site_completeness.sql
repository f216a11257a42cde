WITH expected AS (
    SELECT d_dataset AS dataset_name, b_block_name AS block_name,
           count(*) OVER (PARTITION BY d_dataset) AS expected_blocks
    FROM catalog_datasets d JOIN catalog_blocks b ON b.inst = d.inst AND b_dataset_id = d_dataset_id
    WHERE b_block_name IS NOT NULL
    GROUP BY d_dataset, b_block_name
)
SELECT dataset_name AS dataset, node_name AS site, expected_blocks, count(DISTINCT block_name) AS held_blocks,
       held_blocks / expected_blocks AS completeness
FROM block_replicas JOIN expected USING (dataset_name, block_name)
WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL
GROUP BY dataset_name, node_name, expected_blocks
