SELECT snapshot_date, node_name AS site, dataset_name AS dataset, block_name, block_bytes AS size,
       replica_time_create AS created, br_user_group_id AS groupid, loaded_at
FROM block_replicas
WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
