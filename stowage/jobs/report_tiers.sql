WITH entries AS (
    SELECT node_name, dataset_name, replica_time_create, br_user_group_id, sum(block_bytes) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
), tiers AS (
    SELECT left(node_name, 2) AS section, string_split(dataset_name, '/')[4] AS tier,
           count(*) AS tier_count, coalesce(sum(size), 0)::BIGINT AS bytes
    FROM entries
    WHERE section IN ('T1', 'T2', 'T3')
    GROUP BY ALL
    UNION ALL
    SELECT 'catalog', string_split(d_dataset, '/')[4], count(DISTINCT d_dataset), coalesce(sum(f_file_size), 0)::BIGINT
    FROM catalog_datasets d
    JOIN catalog_blocks b ON b.inst = d.inst AND b_dataset_id = d_dataset_id
    JOIN catalog_files f ON f.inst = b.inst AND f_block_id = b_block_id
    WHERE d.inst = 'GLOBAL'
    GROUP BY ALL
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY tier_count DESC, tier)::INTEGER AS position,
       tier, tier_count, bytes,
       concat('| ', tier, ' | ', tier_count, ' | ', ((bytes + 50000000000) // 100000000000) * 0.1, ' |') AS line
FROM tiers
WHERE tier IS NOT NULL
QUALIFY position <= 5
