WITH replicas AS (
    SELECT node_name, block_name, coalesce(max(block_bytes), 0) AS size,
           min(replica_time_create) FILTER (replica_time_create > 0) AS created
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
)
SELECT node_name AS site, block_name, created, size,
       sum(size) OVER (PARTITION BY node_name ORDER BY created, block_name)::BIGINT AS freed_bytes
FROM (SELECT *, sum(size) OVER (PARTITION BY node_name) AS site_size FROM replicas)
WHERE NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z') AND created IS NOT NULL
  AND block_name IN (SELECT block_name FROM replicas WHERE ends_with(node_name, '_MSS'))
QUALIFY 10 * (freed_bytes::HUGEINT - size) < site_size
