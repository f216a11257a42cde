WITH counts AS (
    SELECT snapshot_date, count(*) AS row_count,
           count(*) FILTER (node_name IS NULL) AS no_site,
           count(*) FILTER (block_bytes IS NULL) AS no_size,
           count(*) FILTER (regexp_full_match(dataset_name, '/[^/]+/[^/]+/[^/]+') IS NOT TRUE) AS bad_name,
           count(*) FILTER (loaded_at::DATE > snapshot_date) AS late_rows,
           count(*) FILTER (
               replica_time_create IS NULL OR replica_time_create <= 0
               OR replica_time_create >= epoch(snapshot_date + 1)
           ) AS bad_time
    FROM block_replicas
    GROUP BY ALL
), distinct_rows AS (
    SELECT snapshot_date, count(*) AS different FROM (SELECT DISTINCT * FROM block_replicas) GROUP BY ALL
), conflicts AS (
    SELECT snapshot_date, node_name, block_name
    FROM block_replicas
    WHERE node_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT block_bytes) > 1
)
SELECT counts.*, row_count - different AS repeated_rows,
       (SELECT count(*) FROM conflicts WHERE conflicts.snapshot_date = counts.snapshot_date) AS conflicting_replicas
FROM counts JOIN distinct_rows USING (snapshot_date)
