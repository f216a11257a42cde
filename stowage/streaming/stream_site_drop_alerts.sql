WITH days AS (
    SELECT snapshot_date, row_number() OVER w AS day_no,
           lag(snapshot_date) OVER w AS previous_day, lead(snapshot_date) OVER w AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM block_replicas)
    WINDOW w AS (ORDER BY snapshot_date)
), sizes AS (
    SELECT snapshot_date, next_day, node_name AS site, coalesce(sum(block_bytes), 0) AS bytes
    FROM block_replicas JOIN days USING (snapshot_date)
    WHERE node_name IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.next_day AS snapshot_date, earlier.site, if(later.site IS NULL, 'missing', 'drop') AS kind,
       coalesce(later.bytes, 0)::BIGINT AS size, earlier.bytes::BIGINT AS previous_size
FROM sizes earlier LEFT JOIN sizes later ON later.site = earlier.site AND later.snapshot_date = earlier.next_day
WHERE earlier.next_day IS NOT NULL AND 5 * coalesce(later.bytes, 0) < 4 * earlier.bytes
