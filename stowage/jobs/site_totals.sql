WITH entries AS (
    SELECT node_name, dataset_name, replica_time_create, br_user_group_id, sum(block_bytes) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL
    GROUP BY ALL
)
SELECT node_name AS site, count(*) AS row_count, coalesce(sum(size), 0)::BIGINT AS sum_size
FROM entries
GROUP BY ALL
