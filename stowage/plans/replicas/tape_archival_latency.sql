WITH waits AS (
    SELECT string_split(d_dataset, '/')[4] AS tier, b_block_id, min(replica_time_create - b_creation_date) AS wait
    FROM catalog_blocks b
    JOIN catalog_datasets d ON d.inst = b.inst AND d_dataset_id = b_dataset_id
    LEFT JOIN block_replicas
        ON block_name = b_block_name AND ends_with(node_name, '_MSS') AND replica_time_create >= b_creation_date
    WHERE b.inst = 'GLOBAL' AND b_block_name IS NOT NULL AND b_creation_date IS NOT NULL AND tier IS NOT NULL
    GROUP BY ALL
), tiers AS (
    SELECT tier, count(*) AS blocks, count(wait) AS archived, list(wait ORDER BY wait NULLS LAST) AS sorted
    FROM waits
    GROUP BY tier
)
SELECT tier, blocks, archived, sorted[(archived + 1) // 2] AS p50_seconds,
       sorted[(9 * archived + 9) // 10] AS p90_seconds, sorted[archived] AS max_seconds
FROM tiers
