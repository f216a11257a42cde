WITH sizes AS (
    SELECT dataset_name AS dataset, coalesce(sum(block_bytes), 0)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND dataset_name IS NOT NULL
      AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
)
SELECT *, row_number() OVER w AS position, sum(size) OVER w::BIGINT AS cumulative_size,
       sum(size) OVER w / nullif(sum(size) OVER (), 0) AS cumulative_share
FROM sizes
WINDOW w AS (ORDER BY size DESC, dataset)
