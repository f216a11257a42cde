SELECT string_split(d_dataset, '/')[3] AS campaign, coalesce(sum(f_file_size), 0)::BIGINT AS unscoped_size,
       coalesce(sum(f_file_size) FILTER (f.inst = d.inst AND d.inst = a.inst), 0)::BIGINT AS scoped_size
FROM catalog_files f
JOIN catalog_datasets d ON d_dataset_id = f_dataset_id
JOIN access_types a ON dataset_access_type_id = d_dataset_access_type_id
WHERE dataset_access_type = 'VALID' AND campaign IS NOT NULL
GROUP BY ALL
