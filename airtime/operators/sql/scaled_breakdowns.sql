SELECT * FROM ({{breakdowns}})
