WITH on_disk AS (
    SELECT *, left(node_name, 2) AS site_class, string_split(dataset_name, '/')[4] AS tier, br_user_group_id AS groupid
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z')
)
SELECT grouping(site_class, tier, groupid)::INTEGER AS level, site_class, tier, groupid,
       coalesce(sum(block_bytes), 0)::BIGINT AS bytes, count(DISTINCT dataset_name) AS datasets
FROM on_disk
WHERE tier IS NOT NULL
GROUP BY CUBE (site_class, tier, groupid)
HAVING count(*) > 0
