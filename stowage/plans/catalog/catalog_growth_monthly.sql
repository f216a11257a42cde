WITH active AS (
    SELECT string_split(d_dataset, '/')[4] AS tier,
           date_trunc('month', make_timestamp(f_creation_date * 1000000))::DATE AS month,
           count(*) AS files, sum(f_file_size) AS bytes
    FROM (SELECT DISTINCT * FROM catalog_files) f
    JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
    WHERE f.inst = 'GLOBAL' AND f_creation_date IS NOT NULL AND tier IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT tier, unnest(generate_series(min(month), (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
    FROM active
    GROUP BY tier
)
SELECT tier, month, coalesce(files, 0) AS new_files, coalesce(bytes, 0)::BIGINT AS new_bytes,
       sum(coalesce(bytes, 0)) OVER (PARTITION BY tier ORDER BY month)::BIGINT AS total_bytes
FROM months LEFT JOIN active USING (tier, month)
