WITH amounts AS (
    SELECT node_name, coalesce(max(block_bytes), 0) AS stored, 0 AS capacity
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND block_name IS NOT NULL
    GROUP BY node_name, block_name
    UNION ALL
    SELECT node_name, 0, coalesce(capacity_bytes, 0) FROM disk_pools
)
SELECT node_name AS site, sum(stored)::BIGINT AS stored, sum(capacity)::BIGINT AS capacity,
       sum(capacity - stored)::BIGINT AS free, sum(stored) / nullif(sum(capacity), 0) AS fill_level
FROM amounts
WHERE NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
GROUP BY ALL
