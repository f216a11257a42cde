WITH aged AS (
    SELECT *, snapshot_date - make_timestamp(replica_time_create * 1000000)::DATE AS age
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
), bands AS (
    SELECT node_name AS site, CASE
        WHEN replica_time_create IS NULL OR replica_time_create <= 0 OR age < 0 THEN 'unknown'
        WHEN age < 30 THEN '0-29'
        WHEN age < 180 THEN '30-179'
        WHEN age < 365 THEN '180-364'
        WHEN age < 730 THEN '365-729'
        ELSE '730+'
    END AS age_band, count(*) AS row_count, coalesce(sum(block_bytes), 0)::BIGINT AS bytes
    FROM aged
    GROUP BY ALL
)
SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY site), 0) AS share
FROM bands
