WITH sizes AS (
    SELECT dataset_name AS dataset, sum(block_bytes)::BIGINT AS replica_size,
           sum(if(NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z'), block_bytes, 0))::BIGINT AS size_on_disk
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND dataset_name IS NOT NULL
    GROUP BY ALL
), printed AS (
    SELECT *, list_transform([replica_size, size_on_disk], lambda size: printf(
        '%.1f %s', size / pow(1024, (length(bin(size)) - 1) // 10),
        ['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB'][(length(bin(size)) + 9) // 10]
    )) AS texts
    FROM sizes
)
SELECT dataset, replica_size, size_on_disk, texts[1] AS readable_size, texts[2] AS readable_on_disk
FROM printed
