SELECT * FROM ({{apply_config_changes}})
