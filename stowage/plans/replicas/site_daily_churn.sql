WITH days AS (
    SELECT snapshot_date, row_number() OVER w AS day_no,
           lag(snapshot_date) OVER w AS previous_day, lead(snapshot_date) OVER w AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM block_replicas)
    WINDOW w AS (ORDER BY snapshot_date)
), replicas AS (
    SELECT snapshot_date, previous_day, next_day, node_name AS site, block_name, coalesce(max(block_bytes), 0) AS size
    FROM block_replicas JOIN days USING (snapshot_date)
    WHERE node_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT next_day AS snapshot_date, site, block_name, size AS old_size FROM replicas WHERE next_day IS NOT NULL
), later AS (
    SELECT snapshot_date, site, block_name, size AS new_size FROM replicas WHERE previous_day IS NOT NULL
)
SELECT snapshot_date, site,
       count(*) FILTER (old_size IS NULL) AS added_blocks,
       coalesce(sum(new_size) FILTER (old_size IS NULL), 0)::BIGINT AS added_bytes,
       count(*) FILTER (new_size IS NULL) AS removed_blocks,
       coalesce(sum(old_size) FILTER (new_size IS NULL), 0)::BIGINT AS removed_bytes,
       coalesce(sum(new_size - old_size), 0)::BIGINT AS resized_bytes
FROM earlier FULL JOIN later USING (snapshot_date, site, block_name)
GROUP BY ALL
