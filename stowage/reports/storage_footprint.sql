WITH sizes AS (
    SELECT stream_name AS stream, coalesce(sum(file_bytes), 0)::BIGINT AS bytes
    FROM storage_streams LEFT JOIN storage_files ON starts_with(file_path, folder || '/')
    GROUP BY ALL
), listed AS (
    SELECT row_number() OVER (ORDER BY bytes DESC, stream) AS position, stream, bytes FROM sizes
    UNION ALL
    SELECT count(*) + 1, 'Total', coalesce(sum(bytes), 0)::BIGINT FROM sizes
)
SELECT position::INTEGER AS position, stream, bytes,
       printf('%.1f %s', bytes / pow(1024, unit), ['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB'][unit + 1]) AS readable
FROM (SELECT *, (length(bin(bytes)) - 1) // 10 AS unit FROM listed)
