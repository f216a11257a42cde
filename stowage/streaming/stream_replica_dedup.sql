WITH kept AS (
    SELECT *
    FROM block_replicas
    WHERE node_name IS NOT NULL AND block_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, node_name, block_name ORDER BY loaded_at DESC, block_bytes DESC NULLS LAST
    ) = 1
)
SELECT snapshot_date, node_name AS site, count(*) AS replicas, coalesce(sum(block_bytes), 0)::BIGINT AS size
FROM kept
GROUP BY ALL
