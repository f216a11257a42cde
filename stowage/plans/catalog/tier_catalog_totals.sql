WITH tiers AS (
    SELECT string_split(d_dataset, '/')[4] AS tier, count(DISTINCT d_dataset) AS tier_count,
           coalesce(sum(f_file_size), 0)::BIGINT AS sum_size
    FROM catalog_datasets d
    JOIN catalog_blocks b ON b.inst = d.inst AND b_dataset_id = d_dataset_id
    JOIN catalog_files f ON f.inst = b.inst AND f_block_id = b_block_id
    WHERE d.inst = 'GLOBAL' AND tier IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum_size / 1e12 AS size_tb, row_number() OVER (ORDER BY tier_count DESC, tier)::INTEGER AS position
FROM tiers
