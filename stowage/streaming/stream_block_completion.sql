WITH blocks AS (
    SELECT b.inst, b_block_id AS block_id, b_file_count AS declared_files, count(f_creation_date) AS seen_files,
           list(f_creation_date ORDER BY f_creation_date NULLS LAST) AS times
    FROM catalog_blocks b
    LEFT JOIN (SELECT DISTINCT * FROM catalog_files) f ON f.inst = b.inst AND f_block_id = b_block_id
    WHERE b_file_count >= 1
    GROUP BY b.inst, b_block_id, b_file_count
)
SELECT inst, block_id, declared_files, seen_files,
       CASE sign(seen_files - declared_files) WHEN -1 THEN 'open' WHEN 0 THEN 'complete' ELSE 'overfull' END AS state,
       times[declared_files] AS completed_at
FROM blocks
