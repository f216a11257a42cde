SELECT d_release AS release, count(DISTINCT d_dataset_id) AS datasets, count(f_file_id) AS nfiles,
       coalesce(sum(f_event_count), 0)::BIGINT AS nevents, coalesce(sum(f_file_size), 0)::BIGINT AS size
FROM catalog_datasets d LEFT JOIN catalog_files f ON f.inst = d.inst AND f_dataset_id = d_dataset_id
WHERE d.inst = 'GLOBAL' AND d_era = 'Thaw15' AND starts_with(d_release, 'REL_6_')
  AND d_creation_date >= epoch(DATE '2015-04-01')
GROUP BY ALL
