WITH ids AS (
    SELECT 'catalog_datasets' AS table_name, inst, d_dataset_id AS id FROM catalog_datasets
    UNION ALL SELECT 'catalog_blocks', inst, b_block_id FROM catalog_blocks
    UNION ALL SELECT 'catalog_files', inst, f_file_id FROM catalog_files
    UNION ALL SELECT 'access_types', inst, dataset_access_type_id FROM access_types
)
SELECT table_name, inst, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (instances > 1) AS shared_ids
FROM (SELECT *, count(DISTINCT inst) OVER (PARTITION BY table_name, id) AS instances FROM ids)
GROUP BY ALL
