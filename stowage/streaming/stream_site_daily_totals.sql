SELECT snapshot_date, node_name AS site, count(*) AS row_count, coalesce(sum(block_bytes), 0)::BIGINT AS size,
       count(*) FILTER (loaded_at::DATE > snapshot_date) AS late_rows
FROM block_replicas
WHERE node_name IS NOT NULL
GROUP BY ALL
