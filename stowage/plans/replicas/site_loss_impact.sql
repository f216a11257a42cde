WITH replicas AS (
    SELECT node_name AS site, dataset_name AS dataset, block_name, coalesce(max(block_bytes), 0) AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND site IS NOT NULL AND dataset IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
), flagged AS (
    SELECT *,
           NOT EXISTS (
               SELECT 1 FROM replicas o WHERE o.dataset = r.dataset AND o.block_name = r.block_name AND o.site <> r.site
           ) AS sole,
           NOT EXISTS (SELECT 1 FROM replicas o WHERE o.dataset = r.dataset AND o.site <> r.site) AS nowhere_else
    FROM replicas r
)
SELECT site, count(*) AS blocks, count(*) FILTER (sole) AS sole_blocks,
       coalesce(sum(size) FILTER (sole), 0)::BIGINT AS sole_bytes,
       count(DISTINCT dataset) FILTER (sole) AS datasets_damaged,
       count(DISTINCT dataset) FILTER (sole AND nowhere_else) AS datasets_lost
FROM flagged
GROUP BY ALL
