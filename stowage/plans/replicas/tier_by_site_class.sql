WITH entries AS (
    SELECT node_name, dataset_name, replica_time_create, br_user_group_id, sum(block_bytes) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
), tiers AS (
    SELECT left(node_name, 2) AS site_class, string_split(dataset_name, '/')[4] AS tier,
           count(*) AS tier_count, coalesce(sum(size), 0)::BIGINT AS sum_size
    FROM entries
    WHERE site_class IN ('T1', 'T2', 'T3') AND tier IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum_size / 1e12 AS size_tb,
       row_number() OVER (PARTITION BY site_class ORDER BY tier_count DESC, tier)::INTEGER AS position
FROM tiers
