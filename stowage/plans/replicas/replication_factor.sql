WITH blocks AS (
    SELECT dataset_name, block_name, coalesce(max(block_bytes), 0) AS size,
           count(DISTINCT node_name) FILTER (NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')) AS disk,
           count(DISTINCT node_name) FILTER (ends_with(node_name, '_MSS')) AS tape
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
)
SELECT string_split(dataset_name, '/')[4] AS tier, disk::INTEGER AS disk_copies, tape::INTEGER AS tape_copies,
       count(*) AS blocks, sum(size)::BIGINT AS bytes
FROM blocks
WHERE tier IS NOT NULL
GROUP BY ALL
