SELECT client_id, CAST(i AS INT) AS position, lst[i].id AS module_id, lst[i].added AS added
FROM (SELECT client_id, lst, unnest(generate_series(1, len(lst))) AS i FROM ({{module_lists}}))
