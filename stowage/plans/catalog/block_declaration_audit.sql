SELECT b.inst, b_block_id AS block_id, b_file_count AS declared_files, count(f_file_id) AS actual_files,
       b_block_size AS declared_bytes, coalesce(sum(f_file_size), 0)::BIGINT AS actual_bytes
FROM catalog_blocks b
LEFT JOIN (SELECT DISTINCT * FROM catalog_files) f ON f.inst = b.inst AND f_block_id = b_block_id
GROUP BY ALL
HAVING declared_files IS DISTINCT FROM actual_files OR declared_bytes IS DISTINCT FROM actual_bytes
