WITH matched AS (
    SELECT *, '("(?:[^"]|"")*"|[^,"]*)' AS field, '\A' || repeat(field || ',', 5) || field || '\z' AS pattern
    FROM replica_dump_lines
), unquoted AS (
    SELECT *, list_transform(
        [regexp_extract(line, pattern, 1), regexp_extract(line, pattern, 2), regexp_extract(line, pattern, 3),
         regexp_extract(line, pattern, 4), regexp_extract(line, pattern, 5), regexp_extract(line, pattern, 6)],
        lambda text: nullif(nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), ''), 'null')
    ) AS fields
    FROM matched
), classified AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN line = 'node_name,dataset_name,block_name,block_bytes,replica_time_create,br_user_group_id' THEN 'header'
        WHEN NOT regexp_matches(line, pattern) THEN 'bad_fields'
        WHEN len(list_filter(fields[4:6], lambda text: NOT regexp_full_match(text, '[0-9]{1,18}'))) > 0
            THEN 'bad_number'
        ELSE 'ok'
    END AS status, if(status = 'ok', fields, NULL) AS kept
    FROM unquoted
)
SELECT dump_date, file_name, line_no, status, kept[1] AS node_name, kept[2] AS dataset_name, kept[3] AS block_name,
       kept[4]::BIGINT AS block_bytes, kept[5]::BIGINT AS replica_time_create, kept[6]::BIGINT AS br_user_group_id
FROM classified
