SELECT dataset_name AS dataset, sum(block_bytes)::BIGINT AS replica_size,
       sum(if(NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z'), block_bytes, 0))::BIGINT AS size_on_disk
FROM block_replicas
WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND dataset_name IS NOT NULL
GROUP BY ALL
