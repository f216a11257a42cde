SELECT b.inst, b_block_id AS block_id, d_dataset AS dataset, b_block_size AS size, max(snapshot_date) AS last_seen
FROM catalog_blocks b
JOIN catalog_datasets d ON d.inst = b.inst AND d_dataset_id = b_dataset_id
JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
LEFT JOIN block_replicas ON block_name = b_block_name AND node_name IS NOT NULL AND snapshot_date <= DATE '2017-02-28'
WHERE dataset_access_type = 'VALID' AND b_block_name IS NOT NULL AND b_creation_date < epoch(DATE '2017-02-28')
GROUP BY ALL
HAVING last_seen IS DISTINCT FROM DATE '2017-02-28'
