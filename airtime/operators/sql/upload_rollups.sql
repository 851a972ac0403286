SELECT * FROM ({{all_rollups}})
