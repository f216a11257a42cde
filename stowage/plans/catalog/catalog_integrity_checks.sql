SELECT 'dataset_without_type' AS rule, inst, d_dataset_id AS id
FROM catalog_datasets d
ANTI JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
UNION
SELECT 'block_without_dataset', inst, b_block_id
FROM catalog_blocks b ANTI JOIN catalog_datasets d ON d.inst = b.inst AND d_dataset_id = b_dataset_id
UNION
SELECT 'file_without_block', inst, f_file_id
FROM catalog_files f ANTI JOIN catalog_blocks b ON b.inst = f.inst AND b_block_id = f_block_id
UNION
SELECT 'file_without_dataset', inst, f_file_id
FROM catalog_files f ANTI JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
UNION
SELECT 'file_dataset_mismatch', f.inst, f_file_id
FROM catalog_files f JOIN catalog_blocks b ON b.inst = f.inst AND b_block_id = f_block_id
WHERE b_dataset_id <> f_dataset_id
UNION
SELECT 'file_repeated', inst, f_file_id FROM catalog_files GROUP BY ALL HAVING count(*) > 1
