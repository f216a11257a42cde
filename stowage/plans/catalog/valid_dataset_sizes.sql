WITH valid_files AS (
    SELECT f.*, d_dataset
    FROM catalog_files f
    JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
    JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    WHERE dataset_access_type = 'VALID'
)
SELECT inst, d_dataset AS dataset, count(*) AS nfiles, sum(f_file_size)::BIGINT AS catalog_size
FROM valid_files
WHERE d_dataset IS NOT NULL
GROUP BY ALL
