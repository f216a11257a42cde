WITH replicas AS (
    SELECT node_name, block_name, coalesce(max(block_bytes), 0) AS size,
           count(*) OVER (PARTITION BY node_name) AS site_blocks
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY node_name, block_name
)
SELECT a.node_name AS site_a, b.node_name AS site_b, count(*) AS shared_blocks,
       sum(least(a.size, b.size))::BIGINT AS shared_bytes,
       count(*) / (a.site_blocks + b.site_blocks - count(*)) AS jaccard
FROM replicas a JOIN replicas b ON a.block_name = b.block_name AND a.node_name < b.node_name
GROUP BY a.node_name, b.node_name, a.site_blocks, b.site_blocks
