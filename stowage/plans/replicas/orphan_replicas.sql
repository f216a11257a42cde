WITH replicas AS (
    SELECT node_name AS site, dataset_name AS dataset, block_name, coalesce(max(block_bytes), 0) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND site IS NOT NULL AND dataset IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
)
SELECT site, dataset, count(*) AS blocks, count(*) FILTER (orphan) AS orphan_blocks,
       sum(size) FILTER (orphan)::BIGINT AS orphan_bytes
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM catalog_blocks WHERE b_block_name = block_name) AS orphan FROM replicas)
GROUP BY ALL
HAVING orphan_blocks > 0
