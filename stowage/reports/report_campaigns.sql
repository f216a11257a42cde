WITH site_sizes AS (
    SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, sum(block_bytes)::BIGINT AS size
    FROM block_replicas
    WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
), valid_files AS (
    SELECT f.*, d_dataset
    FROM catalog_files f
    JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
    JOIN access_types a ON a.inst = d.inst AND dataset_access_type_id = d_dataset_access_type_id
    WHERE dataset_access_type = 'VALID'
), catalogued AS (
    SELECT string_split(d_dataset, '/')[3] AS campaign, coalesce(sum(f_file_size), 0)::BIGINT AS catalog_size
    FROM valid_files
    WHERE campaign IS NOT NULL
    GROUP BY ALL
), replicated AS (
    SELECT campaign, coalesce(sum(size), 0)::BIGINT AS replica_size FROM site_sizes GROUP BY ALL
), matrix AS (
    SELECT campaign, site, coalesce(size, 0) AS size
    FROM (SELECT campaign, unnest((SELECT list(DISTINCT site) FROM site_sizes)) AS site FROM site_sizes GROUP BY 1)
    LEFT JOIN site_sizes USING (campaign, site)
), contest AS (
    SELECT campaign, count(*) FILTER (size <> 0)::INTEGER AS sites,
           list(size ORDER BY size DESC, site) AS sizes, list(site ORDER BY size DESC, site) AS names
    FROM matrix
    GROUP BY campaign
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ranking ORDER BY if(ranking = 'catalog', catalog_size, replica_size) DESC, campaign
    )::INTEGER AS position
    FROM (SELECT *, unnest(['catalog', 'replica']) AS ranking FROM catalogued JOIN replicated USING (campaign))
), cells AS (
    SELECT *, list_transform([replica_size, catalog_size, sizes[1], sizes[2]], lambda size: concat(
        regexp_replace((((size + 5_000_000_000_000) // 10_000_000_000_000)::BIGINT * 0.01)::VARCHAR, '0$', ''),
        ' - ', ((size::HUGEINT * 10 + (1::BIGINT << 49)) // (1::BIGINT << 50))::BIGINT * 0.1
    )) AS texts,
    ((replica_size::HUGEINT * 200 + catalog_size) // nullif(2::HUGEINT * catalog_size, 0))::BIGINT * 0.01 AS ratio
    FROM ranked JOIN contest USING (campaign)
    WHERE position <= 10
)
SELECT ranking, position, campaign, '| ' || concat_ws(
    ' | ', campaign, texts[1], texts[2], coalesce(ratio::VARCHAR, 'n/a'), names[1], coalesce(names[2], 'n/a'),
    texts[3], if(sizes[2] IS NULL, 'n/a', texts[4]), sites
) || ' |' AS line
FROM cells
