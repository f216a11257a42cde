SELECT d_dataset AS dataset, sum(b_file_count)::BIGINT AS nfiles,
       sum(f_event_count)::BIGINT AS nevents, sum(f_file_size)::BIGINT AS size
FROM catalog_datasets d
JOIN catalog_blocks b ON b.inst = d.inst AND b_dataset_id = d_dataset_id
JOIN catalog_files f ON f.inst = b.inst AND f_block_id = b_block_id
WHERE d.inst = 'GLOBAL'
GROUP BY ALL
