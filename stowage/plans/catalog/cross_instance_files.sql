WITH listed AS (
    SELECT f_file_name AS file_name, inst, coalesce(max(f_file_size), 0) AS bytes
    FROM catalog_files
    WHERE f_file_name IS NOT NULL
    GROUP BY ALL
)
SELECT file_name, list(inst ORDER BY inst) AS instances, max(bytes) AS size,
       (sum(bytes) - max(bytes))::BIGINT AS surplus_bytes
FROM listed
GROUP BY file_name
HAVING count(*) > 1
