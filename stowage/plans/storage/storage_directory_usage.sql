WITH placed AS (
    SELECT *, unnest(list_distinct(
        ['/'] || [file_path[:cut - 1] FOR cut IN range(2, length(file_path) + 1) IF file_path[cut] = '/']
    )) AS folder
    FROM storage_files
)
SELECT folder, if(folder = '/', 0, length(folder) - length(replace(folder, '/', '')))::INTEGER AS depth,
       count(*) AS files, sum(file_bytes)::BIGINT AS bytes, count(*) FILTER (file_bytes < 1048576) AS small_files,
       max(modified_at)::DATE AS last_modified
FROM placed
GROUP BY folder
