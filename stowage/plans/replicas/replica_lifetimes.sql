WITH days AS (
    SELECT snapshot_date, row_number() OVER w AS day_no,
           lag(snapshot_date) OVER w AS previous_day, lead(snapshot_date) OVER w AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM block_replicas)
    WINDOW w AS (ORDER BY snapshot_date)
), sightings AS (
    SELECT node_name AS site, block_name, snapshot_date, max(block_bytes) AS size,
           day_no - row_number() OVER (PARTITION BY node_name, block_name ORDER BY day_no) AS run
    FROM block_replicas JOIN days USING (snapshot_date)
    WHERE node_name IS NOT NULL AND block_name IS NOT NULL
    GROUP BY node_name, block_name, snapshot_date, day_no
), runs AS (
    SELECT site, block_name, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           count(*)::INTEGER AS snapshots, max(size) AS max_bytes
    FROM sightings
    GROUP BY site, block_name, run
)
SELECT runs.*, next_day AS gone_on
FROM runs JOIN days ON snapshot_date = last_day
