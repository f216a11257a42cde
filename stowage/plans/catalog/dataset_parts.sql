SELECT inst, d_dataset_id AS dataset_id, pieces[2] AS primary_name, pieces[3] AS campaign, pieces[4] AS tier,
       coalesce(len(pieces) = 4 AND pieces[1] = '' AND NOT list_contains(pieces[2:], ''), false) AS well_formed
FROM (SELECT *, string_split(d_dataset, '/') AS pieces FROM catalog_datasets)
