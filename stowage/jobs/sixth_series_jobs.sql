WITH selected AS (
    SELECT *, string_split(d_dataset, '/')[3] AS campaign, string_split(d_dataset, '/')[4] AS tier
    FROM catalog_datasets
    WHERE tier IN ('RAW', 'SIM-RAW', 'SIM-SUMMARY', 'SIM-COMPACT') AND d_era = 'Thaw15'
      AND starts_with(d_release, 'REL_6_') AND d_creation_date >= epoch(DATE '2015-03-02')
      AND regexp_matches(d_dataset, 'Prompt|Mixed') AND NOT regexp_matches(d_dataset, '_test|backfill')
), valid_files AS (
    SELECT d.*, f_file_size
    FROM selected d
    JOIN catalog_files f ON f.inst = d.inst AND f_dataset_id = d_dataset_id
    JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    WHERE dataset_access_type = 'VALID'
), replicated AS (
    SELECT dataset_name AS d_dataset, string_split(dataset_name, '/')[3] AS campaign, sum(block_bytes) AS replica_size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL
      AND dataset_name IN (SELECT d_dataset FROM selected)
    GROUP BY ALL
), datasets AS (
    SELECT 'dataset' AS job, d_dataset AS entry, sum(f_file_size) AS catalog_size, NULL AS replica_size
    FROM selected d
    JOIN catalog_blocks b ON b.inst = d.inst AND b_dataset_id = d_dataset_id
    JOIN catalog_files f ON f.inst = b.inst AND f_block_id = b_block_id
    WHERE d.inst = 'GLOBAL'
    GROUP BY ALL
), campaigns AS (
    SELECT 'campaign', campaign, catalog_size, replica_size
    FROM (SELECT campaign, sum(f_file_size) AS catalog_size FROM valid_files GROUP BY ALL)
    JOIN (SELECT campaign, sum(replica_size) AS replica_size FROM replicated GROUP BY ALL) USING (campaign)
    ORDER BY replica_size DESC NULLS LAST, campaign
    LIMIT 100
), pairs AS (
    SELECT 'campaign_tier', campaign || '/' || tier AS entry, sum(size) AS catalogued, sum(replica_size) AS stored
    FROM (SELECT d_dataset, tier, sum(f_file_size) AS size FROM valid_files WHERE inst = 'GLOBAL' GROUP BY ALL)
    JOIN replicated USING (d_dataset)
    GROUP BY entry
    ORDER BY catalogued + stored DESC NULLS LAST, entry
    LIMIT 100
)
SELECT job, entry, catalog_size::BIGINT AS catalog_size, replica_size::BIGINT AS replica_size
FROM (FROM datasets UNION ALL FROM campaigns UNION ALL FROM pairs)
