SELECT d_dataset_id AS dataset_id, d_dataset AS dataset, count(f_file_id) AS nfiles,
       coalesce(sum(f_file_size), 0)::BIGINT AS size
FROM catalog_datasets d LEFT JOIN catalog_files f ON f.inst = d.inst AND f_dataset_id = d_dataset_id
WHERE d.inst = 'GLOBAL'
  AND string_split(d_dataset, '/')[4] IN ('SUMMARY', 'COMPACT', 'SIM-SUMMARY', 'SIM-COMPACT')
  AND regexp_matches(d_dataset, 'Thaw1[5-7]|-(Redo|Legacy)')
  AND NOT regexp_matches(d_dataset, '_test|backfill')
GROUP BY ALL
