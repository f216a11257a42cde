WITH files AS (
    SELECT DISTINCT inst, f_file_id AS file_id, f_dataset_id AS dataset_id,
           f_file_size // f_event_count AS bytes_per_event
    FROM catalog_files
    WHERE f_dataset_id IS NOT NULL AND f_file_size > 0 AND f_event_count > 0
), medians AS (
    SELECT inst, dataset_id, list_sort(list(bytes_per_event))[(count(*) + 1) // 2] AS dataset_median
    FROM files
    GROUP BY inst, dataset_id
    HAVING count(*) >= 5
)
SELECT files.*, dataset_median
FROM files JOIN medians USING (inst, dataset_id)
WHERE bytes_per_event > 10::HUGEINT * dataset_median OR dataset_median > 10::HUGEINT * bytes_per_event
