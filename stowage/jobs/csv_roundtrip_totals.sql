SELECT left(node_name, 2) AS site_class, count(*) AS row_count, count(DISTINCT dataset_name) AS datasets,
       coalesce(sum(block_bytes), 0)::BIGINT AS bytes
FROM block_replicas
WHERE snapshot_date = DATE '2017-02-28'
GROUP BY ALL
