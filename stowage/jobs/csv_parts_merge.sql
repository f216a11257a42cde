WITH lines AS (
    SELECT *, 'node_name,dataset_name,block_name,block_bytes,replica_time_create,br_user_group_id' AS header
    FROM replica_dump_lines
)
SELECT DISTINCT dump_date, 1::BIGINT AS position, header AS line FROM lines
UNION ALL
SELECT dump_date, 1 + row_number() OVER (PARTITION BY dump_date ORDER BY file_name, line_no), line
FROM lines
WHERE line <> header
