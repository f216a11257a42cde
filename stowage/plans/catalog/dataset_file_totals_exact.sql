WITH blocks AS (
    SELECT b_dataset_id, b_block_id, b_file_count, count(f_file_id) AS files,
           sum(f_event_count) AS events, sum(f_file_size) AS bytes
    FROM catalog_blocks b
    LEFT JOIN (SELECT DISTINCT * FROM catalog_files) f ON f.inst = b.inst AND f_block_id = b_block_id
    WHERE b.inst = 'GLOBAL'
    GROUP BY ALL
)
SELECT d_dataset_id AS dataset_id, d_dataset AS dataset, count(b_block_id) AS nblocks,
       coalesce(sum(b_file_count), 0)::BIGINT AS declared_files, coalesce(sum(files), 0)::BIGINT AS nfiles,
       coalesce(sum(blocks.events), 0)::BIGINT AS nevents, coalesce(sum(bytes), 0)::BIGINT AS size
FROM catalog_datasets LEFT JOIN blocks ON b_dataset_id = d_dataset_id
WHERE inst = 'GLOBAL'
GROUP BY ALL
