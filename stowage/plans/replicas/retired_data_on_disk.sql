WITH retired AS (
    SELECT d_dataset
    FROM catalog_datasets d
    LEFT JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    GROUP BY ALL
    HAVING count(*) = count(*) FILTER (dataset_access_type IN ('INVALID', 'DEPRECATED', 'DELETED'))
)
SELECT node_name AS site, coalesce(sum(block_bytes), 0)::BIGINT AS disk_bytes,
       coalesce(sum(block_bytes) FILTER (d_dataset IS NOT NULL), 0)::BIGINT AS retired_bytes,
       count(DISTINCT d_dataset) AS retired_datasets, retired_bytes / nullif(disk_bytes, 0) AS share
FROM block_replicas LEFT JOIN retired ON d_dataset = dataset_name
WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
GROUP BY node_name
