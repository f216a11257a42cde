WITH gaps AS (
    SELECT *, f_creation_date - lag(f_creation_date) OVER (PARTITION BY inst, f_dataset_id ORDER BY f_creation_date)
           AS gap
    FROM (SELECT DISTINCT * FROM catalog_files)
    WHERE f_dataset_id IS NOT NULL AND f_creation_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 21600) OVER (PARTITION BY inst, f_dataset_id ORDER BY f_creation_date) AS burst
    FROM gaps
)
SELECT inst, f_dataset_id AS dataset_id, min(f_creation_date) AS first_time, max(f_creation_date) AS last_time,
       count(*) AS nfiles, coalesce(sum(f_file_size), 0)::BIGINT AS size
FROM numbered
GROUP BY inst, f_dataset_id, burst
