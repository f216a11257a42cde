WITH points AS (
    SELECT node_name AS site, snapshot_date - (SELECT max(snapshot_date) FROM block_replicas) AS x,
           coalesce(sum(block_bytes), 0)::DOUBLE AS y
    FROM block_replicas
    WHERE node_name IS NOT NULL
    GROUP BY node_name, snapshot_date
)
SELECT site, count(*)::INTEGER AS snapshots, regr_intercept(y, x) AS fitted_bytes,
       regr_intercept(y, x) + 30 * regr_slope(y, x) AS forecast_bytes
FROM points
GROUP BY site
HAVING count(*) >= 3
