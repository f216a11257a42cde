WITH windows AS (
    SELECT stream_name AS stream, modified_at::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS last_day, file_bytes
    FROM storage_files JOIN storage_streams ON starts_with(file_path, folder || '/')
)
SELECT stream, last_day, count(*) AS files, sum(file_bytes)::BIGINT AS bytes
FROM windows
GROUP BY ALL
