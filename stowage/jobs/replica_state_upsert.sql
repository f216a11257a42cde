SELECT node_name AS site, block_name, dataset_name AS dataset, block_bytes AS size, br_user_group_id AS groupid,
       min(snapshot_date) OVER (PARTITION BY node_name, block_name) AS first_seen, snapshot_date AS last_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM block_replicas) AS present
FROM block_replicas
WHERE node_name IS NOT NULL AND block_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY node_name, block_name
    ORDER BY snapshot_date DESC, loaded_at DESC, block_bytes DESC NULLS LAST,
             br_user_group_id DESC NULLS LAST, dataset_name DESC NULLS LAST
) = 1
