WITH datasets AS (
    SELECT d.inst, d_dataset_id, d_dataset AS dataset, coalesce(sum(f_file_size), 0) AS size
    FROM catalog_datasets d
    LEFT JOIN (SELECT DISTINCT * FROM catalog_files) f ON f.inst = d.inst AND f_dataset_id = d_dataset_id
    WHERE d_dataset IS NOT NULL
    GROUP BY ALL
), blocks AS (
    SELECT dataset_name AS dataset, block_name, coalesce(max(block_bytes), 0) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND dataset_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, catalog_size, stored_size, CASE
    WHEN stored_size IS NULL THEN 'catalog_only'
    WHEN catalog_size IS NULL THEN 'replica_only'
    WHEN stored_size = catalog_size THEN 'match'
    WHEN stored_size < catalog_size THEN 'short'
    ELSE 'excess'
END AS status
FROM (SELECT dataset, max(size)::BIGINT AS catalog_size FROM datasets GROUP BY ALL)
FULL JOIN (SELECT dataset, sum(size)::BIGINT AS stored_size FROM blocks GROUP BY ALL) USING (dataset)
