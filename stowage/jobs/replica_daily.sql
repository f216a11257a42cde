WITH entries AS (
    SELECT node_name, dataset_name, replica_time_create, br_user_group_id, sum(block_bytes) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
)
SELECT '20170228' AS date, node_name AS site, dataset_name AS dataset, size::BIGINT AS size,
       strftime(make_timestamp(replica_time_create * 1000000)::DATE, '%Y%m%d') AS replica_date,
       br_user_group_id AS groupid
FROM entries
