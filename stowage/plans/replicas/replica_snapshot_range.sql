SELECT day::DATE AS snapshot_date, count(r.snapshot_date) AS row_count, count(DISTINCT node_name) AS sites,
       count(DISTINCT dataset_name) AS datasets, coalesce(sum(block_bytes), 0)::BIGINT AS bytes
FROM generate_series(DATE '2017-02-22', DATE '2017-03-01', INTERVAL 1 DAY) calendar(day)
LEFT JOIN block_replicas r ON r.snapshot_date = day::DATE
GROUP BY day
