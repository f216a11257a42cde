WITH days AS (
    SELECT snapshot_date, row_number() OVER w AS day_no,
           lag(snapshot_date) OVER w AS previous_day, lead(snapshot_date) OVER w AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM block_replicas)
    WINDOW w AS (ORDER BY snapshot_date)
), replicas AS (
    SELECT snapshot_date, previous_day, next_day, node_name AS site, block_name, coalesce(max(block_bytes), 0) AS size
    FROM block_replicas JOIN days USING (snapshot_date)
    WHERE block_name IS NOT NULL AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
), lost AS (
    SELECT next_day AS snapshot_date, block_name, min(site) AS from_site
    FROM replicas a
    ANTI JOIN replicas b ON b.snapshot_date = a.next_day AND b.site = a.site AND b.block_name = a.block_name
    GROUP BY ALL
    HAVING count(*) = 1
), gained AS (
    SELECT snapshot_date, block_name, min(site) AS to_site, min(size) AS size
    FROM replicas a
    ANTI JOIN replicas b ON b.snapshot_date = a.previous_day AND b.site = a.site AND b.block_name = a.block_name
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT snapshot_date, from_site, to_site, count(*) AS blocks, sum(size)::BIGINT AS bytes
FROM lost JOIN gained USING (snapshot_date, block_name)
GROUP BY ALL
