WITH daily AS (
    SELECT snapshot_date, string_split(dataset_name, '/')[3] AS campaign,
           coalesce(sum(block_bytes), 0)::BIGINT AS replica_size
    FROM block_replicas
    WHERE node_name IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY replica_size DESC, campaign)::INTEGER AS position
    FROM daily
)
SELECT today.snapshot_date, today.campaign, today.replica_size, today.position,
       earlier.position AS previous_position, today.replica_size - earlier.replica_size AS growth
FROM ranked today LEFT JOIN ranked earlier ON earlier.campaign = today.campaign AND earlier.day_no = today.day_no - 1
WHERE today.position <= 100
