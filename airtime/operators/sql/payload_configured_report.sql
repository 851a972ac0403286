SELECT * FROM ({{configured_report}})
