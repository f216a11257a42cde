WITH days AS (
    SELECT snapshot_date, row_number() OVER w AS day_no,
           lag(snapshot_date) OVER w AS previous_day, lead(snapshot_date) OVER w AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM block_replicas)
    WINDOW w AS (ORDER BY snapshot_date)
), daily AS (
    SELECT node_name AS site, br_user_group_id AS groupid, snapshot_date,
           coalesce(next_day - snapshot_date, 1) AS weight, coalesce(sum(block_bytes), 0) AS bytes
    FROM block_replicas JOIN days USING (snapshot_date)
    WHERE NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
    GROUP BY ALL
)
SELECT site, groupid, sum(bytes * weight)::DECIMAL(38, 0) AS byte_days,
       sum(bytes * weight) / (SELECT sum(coalesce(next_day - snapshot_date, 1)) FROM days) AS mean_bytes,
       max(bytes)::BIGINT AS peak_bytes, first(snapshot_date ORDER BY bytes DESC, snapshot_date) AS peak_day
FROM daily
GROUP BY site, groupid
