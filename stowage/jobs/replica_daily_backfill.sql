WITH entries AS (
    SELECT snapshot_date, node_name, dataset_name, replica_time_create, br_user_group_id, sum(block_bytes) AS size
    FROM block_replicas
    WHERE NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
)
SELECT strftime(snapshot_date, '%Y%m%d') AS date, count(*) AS entries, count(DISTINCT node_name) AS sites,
       coalesce(sum(size), 0)::BIGINT AS size
FROM entries
GROUP BY ALL
