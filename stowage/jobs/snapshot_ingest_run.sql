WITH matched AS (
    SELECT dump_date, regexp_extract(
        line, '\A' || repeat('("(?:[^"]|"")*"|[^,"]*),', 5) || '("(?:[^"]|"")*"|[^,"]*)\z',
        ['a', 'b', 'c', 'd', 'e', 'f']
    ) AS found
    FROM replica_dump_lines
    WHERE regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){5}')
), unquoted AS (
    SELECT dump_date, list_transform(
        [found.a, found.b, found.c, found.d, found.e, found.f],
        lambda text: nullif(nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), ''), 'null')
    ) AS fields
    FROM matched
), added AS (
    SELECT * FROM unquoted
    WHERE len(list_filter(fields[4:6], lambda text: NOT regexp_full_match(text, '[0-9]{1,18}'))) = 0
), history AS (
    SELECT snapshot_date, node_name AS site, block_bytes AS bytes, true AS old,
           (dataset_name, replica_time_create, br_user_group_id) AS entry
    FROM block_replicas
    WHERE snapshot_date IN (SELECT dump_date FROM added)
    UNION ALL
    SELECT dump_date, fields[1], fields[4]::BIGINT, false, (fields[2], fields[5]::BIGINT, fields[6]::BIGINT) FROM added
)
SELECT snapshot_date, site, count(DISTINCT entry) FILTER (old) AS previous_entries,
       coalesce(sum(bytes) FILTER (old), 0)::BIGINT AS previous_size,
       count(DISTINCT entry) AS entries, coalesce(sum(bytes), 0)::BIGINT AS size
FROM history
WHERE NOT regexp_matches(site, '_(MSS|Buffer|Export)\z')
GROUP BY ALL
